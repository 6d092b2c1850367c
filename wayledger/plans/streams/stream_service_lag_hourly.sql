-- uses: event_arrival_lag
SELECT
    timezone('UTC', date_trunc('hour', timezone('UTC', received_at))) AS window_start,
    source_service,
    count(*) AS deliveries,
    count(*) FILTER (is_late) AS late_deliveries,
    max(receipt_lag_ms) AS max_lag_ms
FROM event_arrival_lag
WHERE received_at IS NOT NULL
GROUP BY ALL
