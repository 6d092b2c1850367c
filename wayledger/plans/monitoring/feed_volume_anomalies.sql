WITH landed AS (
    SELECT source_service, timezone('UTC', loaded_at)::DATE AS load_date, event_id
    FROM bi_events
    WHERE loaded_at IS NOT NULL AND source_service IS NOT NULL
),
calendar AS (
    SELECT
        source_service,
        unnest(generate_series(min(load_date), (SELECT max(load_date) FROM landed), INTERVAL 1 DAY))::DATE AS load_date
    FROM landed
    GROUP BY source_service
),
daily AS (
    SELECT source_service, load_date, count(event_id) AS deliveries
    FROM calendar LEFT JOIN landed USING (source_service, load_date)
    GROUP BY ALL
)
SELECT
    d.*,
    if(count(b.load_date) = 14, avg(b.deliveries), NULL) AS baseline_mean,
    if(count(b.load_date) = 14, stddev_samp(b.deliveries), NULL) AS baseline_stddev,
    abs(d.deliveries - baseline_mean) > 3 * baseline_stddev AS is_anomaly
FROM daily d
LEFT JOIN daily b ON b.source_service = d.source_service AND d.load_date - b.load_date BETWEEN 1 AND 14
GROUP BY d.source_service, d.load_date, d.deliveries
