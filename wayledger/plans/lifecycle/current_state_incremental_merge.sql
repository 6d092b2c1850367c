-- uses: lifecycle_events, validated_feed
WITH stored AS (
    SELECT * FROM lifecycle_events WHERE place = last_place
),
merged AS (
    SELECT DISTINCT ON (entity_type, entity_id) *
    FROM (FROM stored UNION ALL BY NAME FROM validated_feed WHERE environment = 'prod' AND new_status IS NOT NULL)
    ORDER BY entity_type, entity_id, occurred_at DESC, sequence_number DESC NULLS LAST, event_id DESC, new_status DESC
)
SELECT
    entity_type,
    entity_id,
    m.new_status AS current_status,
    m.occurred_at AS status_since,
    m.event_id AS last_event_id,
    CASE
        WHEN s.event_id IS NULL THEN 'inserted'
        WHEN (m.new_status, m.occurred_at, m.event_id) = (s.new_status, s.occurred_at, s.event_id) THEN 'unchanged'
        ELSE 'updated'
    END AS merge_action
FROM merged m
LEFT JOIN stored s USING (entity_type, entity_id)
