-- uses: lifecycle_events
SELECT
    e.entity_type,
    e.entity_id,
    e.event_id,
    e.event_name,
    e.occurred_at,
    p.new_status AS expected_previous_status,
    e.previous_status AS claimed_previous_status
FROM lifecycle_events e
JOIN lifecycle_events p ON p.entity_type = e.entity_type AND p.entity_id = e.entity_id AND p.place = e.place - 1
WHERE e.previous_status IS DISTINCT FROM p.new_status
