-- uses: lifecycle_events
SELECT event_id, entity_type, entity_id, previous_status, new_status, occurred_at, source_service
FROM lifecycle_events ANTI JOIN allowed_transitions USING (entity_type, previous_status, new_status)
WHERE previous_status IS NOT NULL
