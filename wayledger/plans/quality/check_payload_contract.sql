-- uses: parsed_events
WITH fields AS (
    SELECT
        e.event_id, e.event_name, e.schema_version, field_path, field_type, is_required,
        json_type(doc) AS payload_kind,
        json_type(doc, '$.' || field_path) AS kind,
        doc ->> ('$.' || field_path) AS text
    FROM parsed_events e
    LEFT JOIN payload_registry USING (event_name, schema_version)
)
SELECT DISTINCT
    event_id,
    event_name,
    schema_version,
    if(payload_kind = 'OBJECT', field_path, NULL) AS field_path,
    CASE
        WHEN field_type IS NULL THEN 'no_contract'
        WHEN payload_kind IS DISTINCT FROM 'OBJECT' THEN 'not_object'
        WHEN text IS NULL THEN if(is_required, 'missing', NULL)
        WHEN NOT CASE field_type
            WHEN 'string' THEN kind = 'VARCHAR'
            WHEN 'number' THEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            WHEN 'integer' THEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND try_cast(text AS DOUBLE) % 1 = 0
            WHEN 'date' THEN regexp_full_match(text, '\d{4}-\d\d-\d\d') AND try_cast(text AS DATE) IS NOT NULL
            WHEN 'timestamp' THEN
                regexp_full_match(text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[\d:.]+(Z|[-+][\d:]+)')
                AND try_cast(text AS TIMESTAMPTZ) IS NOT NULL
            ELSE kind = upper(field_type)
        END THEN 'wrong_type'
    END AS problem
FROM fields
WHERE problem IS NOT NULL
