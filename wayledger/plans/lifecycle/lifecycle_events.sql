SELECT
    *,
    try_cast(payload AS JSON) AS doc,
    row_number() OVER (entity ORDER BY occurred_at, sequence_number NULLS FIRST, event_id) AS place,
    count(*) OVER entity AS last_place
FROM (
    SELECT DISTINCT ON (event_id) * FROM bi_events
    WHERE environment = 'prod' AND new_status IS NOT NULL
    ORDER BY event_id, received_at NULLS FIRST, loaded_at NULLS FIRST
)
WINDOW entity AS (PARTITION BY entity_type, entity_id)
