-- uses: status_chain_gaps, validated_feed
WITH events AS (
    SELECT DISTINCT ON (event_id) *
    FROM (FROM bi_events UNION ALL BY NAME FROM validated_feed)
    WHERE environment = 'prod' AND new_status IS NOT NULL
    ORDER BY event_id, received_at NULLS FIRST, loaded_at NULLS FIRST, line_id NULLS FIRST
),
remaining AS (
    SELECT
        event_id,
        entity_type,
        entity_id,
        lag(new_status) OVER (
            PARTITION BY entity_type, entity_id ORDER BY occurred_at, sequence_number NULLS FIRST, event_id
        ) AS expected_previous_status,
        previous_status AS claimed_previous_status
    FROM events
    QUALIFY expected_previous_status IS NOT NULL AND expected_previous_status IS DISTINCT FROM previous_status
)
SELECT *, if(event_id IN (SELECT event_id FROM status_chain_gaps), 'open', 'new') AS gap_state FROM remaining
UNION ALL
SELECT event_id, entity_type, entity_id, expected_previous_status, claimed_previous_status, 'closed'
FROM status_chain_gaps ANTI JOIN remaining USING (event_id)
