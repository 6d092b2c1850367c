WITH deliveries AS (
    SELECT *, unnest(if(loaded_at <= TIMESTAMPTZ '2026-06-09 18:00:00+00', ['known', 'actual'], ['actual'])) AS side
    FROM bi_events
    WHERE environment = 'prod' AND new_status IS NOT NULL AND occurred_at <= TIMESTAMPTZ '2026-06-09 18:00:00+00'
),
events AS (
    SELECT *, row_number() OVER (ORDER BY occurred_at, sequence_number NULLS FIRST, event_id) AS place
    FROM (
        SELECT DISTINCT ON (side, event_id) * FROM deliveries
        ORDER BY side, event_id, received_at NULLS FIRST, loaded_at NULLS FIRST
    )
)
SELECT
    entity_type,
    entity_id,
    arg_max(new_status, place) FILTER (side = 'known') AS known_status,
    arg_max(new_status, place) FILTER (side = 'actual') AS actual_status,
    known_status IS DISTINCT FROM actual_status AS was_wrong
FROM events
GROUP BY entity_type, entity_id
