-- uses: staged_by_run as staged_versions, versioned_facts
SELECT
    version::INT AS run_no,
    (SELECT list(DISTINCT extract_date ORDER BY extract_date) FROM raw_payment_updates)[version] AS extract_date,
    * EXCLUDE (version),
    total_revenue::DOUBLE / payment_count AS avg_payment_value,
    failed_payment_count / payment_count AS failed_payment_rate
FROM (
    SELECT
        version,
        date_trunc('month', timezone('UTC', initiated_at))::DATE AS month_start,
        company_id,
        sum(amount_usd) FILTER (final_status = 'succeeded') AS total_revenue,
        count(*) AS payment_count,
        count(*) FILTER (final_status = 'failed') AS failed_payment_count
    FROM versioned_facts
    GROUP BY ALL
)
