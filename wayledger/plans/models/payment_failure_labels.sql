-- uses: fct_payments_build
SELECT
    payment_key,
    if(initiated_at < TIMESTAMPTZ '2026-07-01 00:00:00+00', 'train', 'test') AS data_split,
    (final_status = 'failed')::INT AS label
FROM fct_payments_build
WHERE initiated_at IS NOT NULL AND final_status IN ('succeeded', 'refunded', 'failed')
