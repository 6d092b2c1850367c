-- uses: stg_reservations_scd2
SELECT
    least_company AS company_id,
    date_trunc('month', first_seen)::DATE AS cohort_month,
    count(*) AS reservation_count,
    count(*) FILTER (new_status = 'completed') AS completed_count,
    count(*) FILTER (new_status = 'cancelled') AS cancelled_count,
    cancelled_count / reservation_count AS cancellation_rate,
    sum(amount_usd) FILTER (new_status = 'cancelled') AS cancelled_amount_usd
FROM (
    SELECT *, min(company_id) OVER own AS least_company, min(valid_from) OVER own AS first_seen
    FROM stg_reservations_scd2
    WINDOW own AS (PARTITION BY reservation_id)
)
WHERE is_current
GROUP BY least_company, cohort_month
