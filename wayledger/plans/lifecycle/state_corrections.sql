-- uses: booking_state_reconcile
-- The events that a forward repair appends, without their generated ids.
SELECT
    'booking' AS event_domain,
    'state_corrected' AS event_name,
    'booking' AS entity_type,
    reservation_id AS entity_id,
    'system' AS actor_type,
    'prod' AS environment,
    log_status AS previous_status,
    if(source_status = 'pending', 'requested', source_status) AS new_status,
    (SELECT max(occurred_at) FROM bi_events) + INTERVAL 1 MILLISECOND AS occurred_at
FROM booking_state_reconcile
WHERE outcome IN ('mismatch', 'missing_in_log') AND source_status IS NOT NULL
