-- uses: valid_deliveries as bi_events, snapshot_history_capture as raw_reservations
-- uses: booking_state_reconcile, entity_current_state
SELECT
    reservation_id,
    source_status,
    log_status AS status_before,
    outcome AS outcome_before,
    outcome IN ('mismatch', 'missing_in_log') AND source_status IS NOT NULL AS was_repaired,
    if(was_repaired, if(source_status = 'pending', 'requested', source_status), log_status) AS status_after,
    if(was_repaired, (SELECT max(occurred_at) FROM bi_events) + INTERVAL 1 MILLISECOND, status_since) AS status_since,
    if(was_repaired, 'match', outcome) AS outcome_after
FROM booking_state_reconcile
LEFT JOIN entity_current_state ON entity_type = 'booking' AND entity_id = reservation_id
