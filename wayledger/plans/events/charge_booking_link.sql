-- uses: production_events
SELECT c.*, min(b.occurred_at) AS booked_at, epoch_ms(charged_at) - epoch_ms(min(b.occurred_at)) AS delay_ms
FROM (
    SELECT
        event_id,
        entity_id AS payment_id,
        json_value(doc, '$.reservation_id') ->> '$' AS reservation_id,
        json_value(doc, '$.payment_policy') ->> '$' AS payment_policy,
        occurred_at AS charged_at
    FROM production_events
    WHERE event_name = 'payment_charged'
) c
LEFT JOIN production_events b ON b.entity_type = 'booking' AND b.entity_id = c.reservation_id
GROUP BY c.event_id, payment_id, reservation_id, payment_policy, charged_at
