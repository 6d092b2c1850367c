-- uses: event_dedup, stg_reservations_scd2, fct_payments_build
SELECT
    event_id,
    entity_type,
    entity_id,
    coalesce(h.hotel_id, u.user_id, b.reservation_id, p.payment_key) IS NOT NULL AS is_matched,
    h.hotel_name,
    h.city,
    coalesce(u.company_id, b.company_id, p.company_id) AS company_id,
    u.user_role,
    coalesce(b.new_status, p.final_status) AS entity_status,
    coalesce(b.amount_usd, p.amount_usd) AS amount_usd
FROM event_dedup
LEFT JOIN hotels h ON h.hotel_id = if(entity_type = 'hotel', entity_id, NULL)
LEFT JOIN app_users u ON u.user_id = if(entity_type = 'user', entity_id, NULL)
LEFT JOIN stg_reservations_scd2 b ON b.reservation_id = if(entity_type = 'booking', entity_id, NULL) AND b.is_current
LEFT JOIN fct_payments_build p ON p.payment_key = if(entity_type = 'payment', entity_id, NULL)
