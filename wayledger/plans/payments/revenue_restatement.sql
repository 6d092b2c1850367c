-- uses: payment_measures
SELECT
    initiated_date,
    count(*) FILTER (version = 'built') AS payments_before,
    count(*) FILTER (version = 'merged') AS payments_after,
    coalesce(sum(revenue) FILTER (version = 'built'), 0) AS revenue_before,
    coalesce(sum(revenue) FILTER (version = 'merged'), 0) AS revenue_after,
    revenue_after - revenue_before AS revenue_change
FROM payment_measures
WHERE version != 'streamed'
GROUP BY initiated_date
