-- uses: funnel_progress, journey_summary
SELECT
    company_id,
    date_trunc('week', timezone('UTC', searched_at))::DATE AS week_start,
    count(*) AS searched,
    count(*) FILTER (last_step >= 2) AS booked,
    count(*) FILTER (last_step >= 3) AS approved,
    count(*) FILTER (last_step >= 4) AS paid,
    paid / searched AS conversion
FROM funnel_progress
JOIN journey_summary USING (correlation_id)
LEFT JOIN app_users ON user_id = subject_user_id
WHERE last_step >= 1
GROUP BY company_id, week_start
