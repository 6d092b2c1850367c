SELECT
    correlation_id,
    if(min(occurred_at) < TIMESTAMPTZ '2026-07-01 00:00:00+00', 'train', 'test') AS data_split,
    bool_or(environment = 'synthetic')::INT AS label
FROM (
    SELECT DISTINCT ON (event_id) * FROM bi_events
    WHERE environment IN ('prod', 'synthetic') AND correlation_id IS NOT NULL
    ORDER BY event_id, received_at NULLS FIRST, loaded_at NULLS FIRST
)
GROUP BY correlation_id
