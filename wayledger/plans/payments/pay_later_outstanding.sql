-- uses: lifecycle_events, entity_current_state, fct_payments_build
WITH creations AS (
    SELECT * FROM lifecycle_events
    WHERE entity_type = 'booking' AND event_name = 'booking_initialized'
    QUALIFY place = min(place) OVER (PARTITION BY entity_id)
)
SELECT
    c.entity_id AS reservation_id,
    s.current_status,
    c.occurred_at AS booked_at,
    try_cast(c.doc ->> '$.total_usd' AS DECIMAL(38, 9)) AS total_usd,
    count(p.payment_key) AS attempts,
    count(*) FILTER (p.final_status = 'failed') AS failed_attempts,
    c.occurred_at < TIMESTAMPTZ '2026-07-30 00:00:00+00' AS is_due
FROM creations c
JOIN entity_current_state s USING (entity_type, entity_id)
LEFT JOIN fct_payments_build p ON p.reservation_id = c.entity_id
WHERE (c.doc ->> '$.payment_policy') = 'pay_later' AND s.current_status IN ('approved', 'completed')
GROUP BY c.entity_id, s.current_status, c.occurred_at, c.doc
HAVING count(*) FILTER (p.final_status = 'succeeded') = 0
