WITH lines AS (
    SELECT *, try_cast(raw_line AS JSON) AS doc FROM event_feed
),
mistyped AS (
    SELECT line_id
    FROM lines, json_each(lines.doc) m
    WHERE m.type != 'NULL' AND CASE
        WHEN m.key IN ('occurred_at', 'received_at') THEN
            NOT regexp_full_match(m.value ->> '$', '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[\d:.]+(Z|[-+][\d:]+)')
            OR try_cast(m.value ->> '$' AS TIMESTAMPTZ) IS NULL
        WHEN m.key IN ('sequence_number', 'schema_version') THEN
            m.type NOT IN ('BIGINT', 'UBIGINT') OR try_cast(m.value ->> '$' AS BIGINT) IS NULL
        ELSE m.type != 'VARCHAR' AND m.key IN (
            'event_id', 'event_domain', 'event_name', 'entity_type', 'entity_id', 'subject_user_id',
            'correlation_id', 'actor_type', 'actor_id', 'previous_status', 'new_status', 'source_service',
            'environment'
        )
    END
),
validated AS (
    SELECT
        *,
        CASE
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN list_count(
                doc ->> ['event_id', 'event_domain', 'event_name', 'entity_type', 'entity_id', 'occurred_at']
            ) < 6 THEN 'missing_required'
            WHEN line_id IN (FROM mistyped) THEN 'bad_type'
            ELSE 'appended'
        END AS verdict
    FROM lines
)
SELECT
    line_id,
    verdict,
    event ->> 'event_id' AS event_id,
    event ->> 'event_name' AS event_name,
    event ->> 'entity_type' AS entity_type,
    event ->> 'entity_id' AS entity_id,
    event ->> 'previous_status' AS previous_status,
    event ->> 'new_status' AS new_status,
    event ->> 'environment' AS environment,
    (event ->> 'occurred_at')::TIMESTAMPTZ AS occurred_at,
    (event ->> 'received_at')::TIMESTAMPTZ AS received_at,
    if(verdict = 'appended', landed_at, NULL) AS loaded_at,
    (event ->> 'sequence_number')::BIGINT AS sequence_number,
    event ->> 'correlation_id' AS correlation_id,
    (event ->> 'schema_version')::BIGINT AS schema_version,
    (event -> 'payload')::VARCHAR AS payload,
    timezone('UTC', occurred_at)::DATE AS event_date
FROM (SELECT *, if(verdict = 'appended', doc, NULL) AS event FROM validated)
