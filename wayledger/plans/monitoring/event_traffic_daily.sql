SELECT
    event_date,
    source_service,
    environment,
    count(*) AS deliveries,
    count(DISTINCT event_id) AS event_count,
    deliveries - event_count AS replays,
    replays / deliveries AS replay_share,
    deliveries / sum(count(*)) OVER (PARTITION BY event_date, source_service) AS environment_share
FROM (SELECT *, timezone('UTC', occurred_at)::DATE AS event_date FROM bi_events)
GROUP BY event_date, source_service, environment
