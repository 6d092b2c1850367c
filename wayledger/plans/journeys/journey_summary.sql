-- uses: production_events
WITH placed AS (
    SELECT *, row_number() OVER (ORDER BY occurred_at, sequence_number NULLS FIRST, event_id) AS place
    FROM production_events
    WHERE correlation_id IS NOT NULL
)
SELECT
    correlation_id,
    arg_min(subject_user_id, place) AS subject_user_id,
    min(occurred_at) AS started_at,
    max(occurred_at) AS ended_at,
    count(*) AS event_count,
    count(DISTINCT source_service) AS service_count,
    string_agg(event_name, '>' ORDER BY place) FILTER (place = first_place) AS event_path
FROM (SELECT *, min(place) OVER (PARTITION BY correlation_id, event_name) AS first_place FROM placed)
GROUP BY correlation_id
