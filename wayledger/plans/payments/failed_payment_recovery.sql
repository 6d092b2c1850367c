-- uses: fct_payments_build
SELECT
    f.payment_key,
    f.reservation_id,
    f.amount_usd,
    f.resolved_at AS failed_at,
    s.payment_key AS recovered_by,
    epoch_ms(s.initiated_at) - epoch_ms(f.resolved_at) AS recovery_delay_ms
FROM fct_payments_build f
LEFT JOIN fct_payments_build s
    ON s.reservation_id = f.reservation_id AND s.final_status = 'succeeded' AND s.initiated_at > f.resolved_at
WHERE f.final_status = 'failed'
QUALIFY row_number() OVER (PARTITION BY f.payment_key ORDER BY s.initiated_at, s.payment_key) = 1
