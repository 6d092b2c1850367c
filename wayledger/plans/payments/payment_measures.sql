-- uses: fact_versions
SELECT
    *,
    timezone('UTC', initiated_at)::DATE AS initiated_date,
    if(final_status = 'succeeded', amount_usd, NULL) AS revenue,
    if(final_status = 'failed', 1, NULL) AS failure
FROM fact_versions
