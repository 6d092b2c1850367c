-- uses: lifecycle_events
SELECT entity_type, entity_id, new_status AS current_status, occurred_at AS status_since
FROM lifecycle_events
WHERE place = last_place
