SELECT *, try_cast(payload AS JSON) AS doc
FROM (
    SELECT DISTINCT ON (event_id) * FROM bi_events
    WHERE environment = 'prod'
    ORDER BY event_id, received_at NULLS FIRST, loaded_at NULLS FIRST
)
