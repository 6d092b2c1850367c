-- uses: lifecycle_events
SELECT
    event_id,
    entity_id AS payment_id,
    correlation_id,
    occurred_at AS retried_at,
    row_number() OVER (PARTITION BY entity_id ORDER BY place) AS retry_no
FROM lifecycle_events
WHERE entity_type = 'payment' AND previous_status = 'failed' AND new_status = 'processing'
