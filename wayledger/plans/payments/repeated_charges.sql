-- uses: fct_payments_build
SELECT
    p.payment_key,
    reservation_id,
    amount_usd,
    p.initiated_at,
    e.payment_key AS earlier_key,
    epoch_ms(p.initiated_at) - epoch_ms(e.initiated_at) AS delay_ms
FROM fct_payments_build p
JOIN fct_payments_build e USING (reservation_id, amount_usd, final_status)
WHERE final_status = 'succeeded' AND amount_usd > 0
    AND e.initiated_at >= p.initiated_at - INTERVAL 24 HOUR
    AND (e.initiated_at, e.payment_key) < (p.initiated_at, p.payment_key)
QUALIFY row_number() OVER (PARTITION BY p.payment_key ORDER BY e.initiated_at DESC, e.payment_key DESC) = 1
