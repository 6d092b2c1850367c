-- uses: entity_current_state
SELECT
    coalesce(entity_id, s.reservation_id) AS reservation_id,
    current_status AS log_status,
    source_status,
    CASE
        WHEN entity_id IS NULL THEN 'missing_in_log'
        WHEN s.reservation_id IS NULL THEN 'missing_in_source'
        WHEN log_status = source_status THEN 'match'
        WHEN log_status IN ('initialized', 'requested', 'pending')
            AND source_status IN ('initialized', 'requested', 'pending') THEN 'match'
        ELSE 'mismatch'
    END AS outcome
FROM (FROM entity_current_state WHERE entity_type = 'booking')
FULL JOIN (
    SELECT reservation_id, max(status) AS source_status
    FROM raw_reservations
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM raw_reservations)
    GROUP BY reservation_id
) s ON s.reservation_id = entity_id
