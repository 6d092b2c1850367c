-- uses: lifecycle_events
SELECT
    entity_type,
    previous_status,
    new_status,
    count(*) AS transition_count,
    count(*) / sum(count(*)) OVER (PARTITION BY entity_type, previous_status) AS exit_share
FROM lifecycle_events
GROUP BY entity_type, previous_status, new_status
