-- uses: production_events
WITH clicks AS (
    SELECT
        entity_id AS hotel_id,
        correlation_id,
        EXISTS (
            FROM production_events b
            WHERE b.event_name = 'booking_initialized' AND b.correlation_id = c.correlation_id
                AND b.occurred_at >= c.occurred_at
                AND json_type(b.doc, '$.hotel_id') = 'VARCHAR' AND (b.doc ->> '$.hotel_id') = c.entity_id
        ) AS led_to_booking
    FROM production_events c
    WHERE event_name = 'search_result_clicked' AND entity_type = 'hotel'
)
SELECT
    hotel_id,
    city,
    count(*) AS click_count,
    count(DISTINCT correlation_id) AS clicking_journeys,
    count(DISTINCT correlation_id) FILTER (led_to_booking) AS booking_journeys,
    booking_journeys / nullif(clicking_journeys, 0) AS conversion
FROM clicks LEFT JOIN hotels USING (hotel_id)
GROUP BY hotel_id, city
