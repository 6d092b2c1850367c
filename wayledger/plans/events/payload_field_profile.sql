-- uses: payload_members
SELECT
    m.event_name,
    m.schema_version,
    field_name,
    json_type,
    count(*) AS event_count,
    min(occurred_at) AS first_seen_at,
    max(occurred_at) AS last_seen_at,
    field_path IS NOT NULL AS is_registered
FROM payload_members m
LEFT JOIN payload_registry r
    ON r.event_name = m.event_name AND r.schema_version = m.schema_version AND field_path = field_name
GROUP BY ALL
