-- uses: event_dedup
SELECT
    source_service,
    count(*) AS event_count,
    count(lag_ms) AS timed_events,
    count(*) FILTER (lag_ms > 300000) AS late_events,
    quantile_cont(lag_ms, 0.5) AS median_lag_ms,
    quantile_cont(lag_ms, 0.95) AS p95_lag_ms,
    max(lag_ms) AS max_lag_ms
FROM (SELECT *, epoch_ms(received_at) - epoch_ms(occurred_at) AS lag_ms FROM event_dedup)
GROUP BY source_service
