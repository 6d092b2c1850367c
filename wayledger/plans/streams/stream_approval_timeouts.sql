-- uses: event_time_in_status
SELECT
    event_id,
    entity_id AS reservation_id,
    entered_at AS requested_at,
    entered_at + INTERVAL 24 HOUR AS deadline_at,
    left_at AS decided_at
FROM event_time_in_status
WHERE entity_type = 'booking' AND status = 'requested' AND deadline_at < coalesce(left_at, (
    SELECT max(occurred_at) FROM bi_events
    WHERE environment = 'prod' AND entity_type = 'booking' AND new_status IS NOT NULL
))
