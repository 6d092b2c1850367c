-- uses: fct_payments_build
SELECT
    company_id,
    payment_policy,
    sum(amount_usd) AS total_revenue,
    count(*) AS payment_count,
    total_revenue::DOUBLE / payment_count AS avg_payment_value
FROM fct_payments_build
WHERE final_status = 'succeeded'
GROUP BY company_id, payment_policy
