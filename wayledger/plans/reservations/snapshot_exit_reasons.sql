-- uses: snapshot_exits, lifecycle_events
SELECT
    * EXCLUDE (evidence),
    CASE evidence WHEN 'snapshot' THEN last_status WHEN 'log' THEN log_status ELSE 'unexplained' END AS exit_reason,
    evidence
FROM (
    SELECT
        reservation_id,
        last_status,
        absent_on,
        arg_max(new_status, place) AS log_status,
        CASE
            WHEN last_status IN ('completed', 'cancelled') THEN 'snapshot'
            WHEN log_status IN ('completed', 'cancelled') THEN 'log'
        END AS evidence
    FROM snapshot_exits
    LEFT JOIN lifecycle_events
        ON entity_type = 'booking' AND entity_id = reservation_id AND timezone('UTC', occurred_at)::DATE <= absent_on
    WHERE returned_on IS NULL
    GROUP BY reservation_id, last_status, absent_on
)
