-- uses: lifecycle_events
SELECT
    entity_id AS reservation_id,
    min(occurred_at) FILTER (event_name = 'booking_initialized') AS booked_at,
    if(booked_at < TIMESTAMPTZ '2026-07-01 00:00:00+00', 'train', 'test') AS data_split,
    (arg_max(new_status, place) = 'cancelled')::INT AS label
FROM lifecycle_events
WHERE entity_type = 'booking'
GROUP BY entity_id
HAVING booked_at IS NOT NULL AND arg_max(new_status, place) IN ('cancelled', 'completed')
