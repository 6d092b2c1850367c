-- uses: funnel_progress
SELECT
    *,
    journeys / nullif(lag(journeys) OVER (ORDER BY step_no), 0) AS step_conversion,
    journeys / nullif(first_value(journeys) OVER (ORDER BY step_no), 0) AS overall_conversion
FROM (
    SELECT *, (SELECT count(*) FROM funnel_progress WHERE last_step >= step_no) AS journeys
    FROM (VALUES (1, 'search'), (2, 'book'), (3, 'approve'), (4, 'pay')) steps(step_no, step_name)
)
