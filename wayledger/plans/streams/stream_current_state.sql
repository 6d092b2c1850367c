SELECT DISTINCT ON (entity_type, entity_id)
    entity_type, entity_id, new_status AS current_status, occurred_at AS status_since, event_id AS last_event_id
FROM bi_events
WHERE environment = 'prod' AND new_status IS NOT NULL
ORDER BY entity_type, entity_id, occurred_at DESC, sequence_number DESC NULLS LAST, event_id DESC, new_status DESC
