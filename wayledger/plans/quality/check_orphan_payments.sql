-- uses: stg_payments_full_refresh, stg_reservations_scd2
SELECT payment_event_id, payment_id, reservation_id, status, amount_usd, created_at
FROM stg_payments_full_refresh ANTI JOIN stg_reservations_scd2 USING (reservation_id)
WHERE reservation_id IS NOT NULL
