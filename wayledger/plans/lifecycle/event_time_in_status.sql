-- uses: lifecycle_events
SELECT
    e.entity_type,
    e.entity_id,
    e.event_id,
    e.new_status AS status,
    n.new_status AS next_status,
    e.occurred_at AS entered_at,
    n.occurred_at AS left_at,
    epoch_ms(n.occurred_at) - epoch_ms(e.occurred_at) AS duration_ms
FROM lifecycle_events e
LEFT JOIN lifecycle_events n ON n.entity_type = e.entity_type AND n.entity_id = e.entity_id AND n.place = e.place + 1
