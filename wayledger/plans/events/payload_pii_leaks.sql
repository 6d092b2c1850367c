SELECT
    source_service,
    event_name,
    field_name,
    count(*) AS deliveries,
    len(list_distinct(list(subject_user_id) || list(if(entity_type = 'user', entity_id, NULL)))) AS subjects,
    max(occurred_at) AS last_seen_at
FROM (
    SELECT *, unnest(list_distinct([lower(name) FOR name IN json_keys(try_cast(payload AS JSON))])) AS field_name
    FROM bi_events
)
WHERE field_name IN ('full_name', 'email', 'phone')
GROUP BY ALL
