-- uses: event_time_in_status, lifecycle_events
SELECT
    company_id,
    count(*) AS requests,
    count(*) FILTER (left_at IS NULL) AS still_pending,
    count(latency) AS approvals,
    count(*) FILTER (latency > 86400000) AS slow_approvals,
    quantile_cont(latency, 0.5) AS median_latency_ms,
    quantile_cont(latency, 0.95) AS p95_latency_ms,
    min(entered_at) FILTER (left_at IS NULL) AS oldest_pending_since
FROM (SELECT *, if(next_status = 'approved', duration_ms, NULL) AS latency FROM event_time_in_status) s
JOIN lifecycle_events USING (event_id)
LEFT JOIN app_users ON user_id = subject_user_id
WHERE s.entity_type = 'booking' AND status = 'requested'
GROUP BY company_id
