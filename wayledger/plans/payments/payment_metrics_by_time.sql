-- uses: payment_measures
SELECT
    grain,
    date_trunc(grain, initiated_date)::DATE AS period_start,
    sum(revenue) AS total_revenue,
    count(*) AS payment_count,
    count(failure) AS failed_payment_count,
    total_revenue::DOUBLE / nullif(payment_count, 0) AS avg_payment_value,
    failed_payment_count / nullif(payment_count, 0) AS failed_payment_rate
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM payment_measures WHERE version = 'built')
GROUP BY grain, period_start
