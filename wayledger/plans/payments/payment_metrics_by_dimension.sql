-- uses: payment_measures
SELECT
    dimension,
    dimension_value,
    sum(revenue) AS total_revenue,
    count(*) AS payment_count,
    count(failure) AS failed_payment_count,
    total_revenue::DOUBLE / nullif(payment_count, 0) AS avg_payment_value,
    failed_payment_count / nullif(payment_count, 0) AS failed_payment_rate
FROM payment_measures
UNPIVOT INCLUDE NULLS (
    dimension_value FOR dimension IN (company_id, payment_policy, payment_method, final_status, reservation_id)
)
WHERE version = 'built'
GROUP BY dimension, dimension_value
