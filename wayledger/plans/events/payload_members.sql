-- uses: parsed_events
SELECT
    e.event_id, e.event_name, e.schema_version, e.occurred_at,
    m.key AS field_name,
    CASE
        WHEN m.type = 'VARCHAR' THEN 'string'
        WHEN m.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(m.type)
    END AS json_type,
    m.value ->> '$' AS text
FROM parsed_events e, json_each(e.doc) m
WHERE json_type(e.doc) = 'OBJECT'
