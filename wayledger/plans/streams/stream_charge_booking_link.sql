SELECT DISTINCT
    c.event_id AS charge_event_id,
    b.event_id AS booking_event_id,
    b.entity_id AS reservation_id,
    c.occurred_at AS charged_at,
    b.occurred_at AS booked_at,
    epoch_ms(c.occurred_at) - epoch_ms(b.occurred_at) AS delay_ms
FROM (SELECT *, try_cast(payload AS JSON) -> '$.reservation_id' AS named FROM bi_events) c
JOIN bi_events b ON b.entity_id = (named ->> '$') AND json_type(named) = 'VARCHAR'
WHERE c.environment = 'prod' AND c.event_name = 'payment_charged'
    AND b.environment = 'prod' AND b.event_name = 'booking_initialized'
    AND c.occurred_at BETWEEN b.occurred_at AND b.occurred_at + INTERVAL 168 HOUR
