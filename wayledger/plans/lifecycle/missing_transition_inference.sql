-- uses: status_chain_gaps
WITH RECURSIVE routes(entity_type, route) AS (
    SELECT entity_type, [previous_status, new_status] FROM allowed_transitions
    UNION ALL
    SELECT r.entity_type, list_append(route, new_status)
    FROM routes r
    JOIN allowed_transitions t ON t.entity_type = r.entity_type AND previous_status = route[-1]
    WHERE NOT list_contains(route, new_status)
)
SELECT
    event_id,
    g.entity_type,
    entity_id,
    expected_previous_status,
    claimed_previous_status,
    (len(route) - 1)::INT AS missing_steps,
    array_to_string(route, '>') AS missing_path
FROM status_chain_gaps g
LEFT JOIN routes r
    ON r.entity_type = g.entity_type AND route[1] = expected_previous_status AND route[-1] = claimed_previous_status
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY len(route), route) = 1
