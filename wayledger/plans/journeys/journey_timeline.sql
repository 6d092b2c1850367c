SELECT
    correlation_id,
    row_number() OVER (
        PARTITION BY correlation_id ORDER BY occurred_at, sequence_number NULLS FIRST, event_id
    ) AS step_no,
    event_id, occurred_at, event_domain, event_name, entity_type, entity_id, source_service, actor_type,
    try_cast(try_cast(payload AS JSON) ->> '$.amount_usd' AS DECIMAL(38, 9)) AS amount_usd
FROM (
    SELECT DISTINCT ON (event_id) * FROM bi_events
    WHERE correlation_id IS NOT NULL
    ORDER BY event_id, received_at NULLS FIRST, loaded_at NULLS FIRST
)
