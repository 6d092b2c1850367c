-- uses: payment_measures
SELECT
    coalesce(nullif(concat_ws(
        ',',
        if(grouping(month_start) = 0, 'month_start', NULL),
        if(grouping(company_id) = 0, 'company_id', NULL),
        if(grouping(payment_policy) = 0, 'payment_policy', NULL),
        if(grouping(payment_method) = 0, 'payment_method', NULL)
    ), ''), 'all') AS grouped_by,
    month_start,
    company_id,
    payment_policy,
    payment_method,
    sum(revenue) AS total_revenue,
    count(*) AS payment_count,
    count(failure) AS failed_payment_count,
    total_revenue::DOUBLE / nullif(payment_count, 0) AS avg_payment_value,
    failed_payment_count / nullif(payment_count, 0) AS failed_payment_rate
FROM (SELECT *, date_trunc('month', initiated_date)::DATE AS month_start FROM payment_measures)
WHERE version = 'built'
GROUP BY CUBE (month_start, company_id, payment_policy, payment_method)
HAVING count(*) > 0
