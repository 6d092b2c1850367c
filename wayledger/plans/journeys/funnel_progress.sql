-- uses: production_events
SELECT
    correlation_id,
    min(occurred_at) FILTER (event_name = 'search_performed') AS searched_at,
    min(occurred_at) FILTER (event_name = 'booking_initialized') AS booked_at,
    min(occurred_at) FILTER (event_name = 'booking_approved') AS approved_at,
    min(occurred_at) FILTER (event_name = 'payment_charged') AS paid_at,
    CASE
        WHEN searched_at IS NULL THEN 0
        WHEN (booked_at >= searched_at) IS NOT TRUE THEN 1
        WHEN (approved_at >= booked_at) IS NOT TRUE THEN 2
        WHEN (paid_at >= approved_at) IS NOT TRUE THEN 3
        ELSE 4
    END AS last_step
FROM production_events
WHERE correlation_id IS NOT NULL
GROUP BY correlation_id
