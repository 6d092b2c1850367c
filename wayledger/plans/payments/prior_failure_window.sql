-- uses: fct_payments_build
SELECT
    p.payment_key,
    p.reservation_id,
    p.initiated_at,
    count(f.payment_key) AS prior_failures,
    p.had_failed_attempt_prior_24h
FROM fct_payments_build p
LEFT JOIN fct_payments_build f
    ON f.reservation_id = p.reservation_id AND f.payment_key != p.payment_key AND f.final_status = 'failed'
    AND epoch_us(p.initiated_at) - epoch_us(f.resolved_at) BETWEEN 1 AND 86400000000
GROUP BY ALL
