SELECT
    timezone('UTC', occurred_at)::DATE AS event_date,
    event_domain,
    event_name,
    count(*) FILTER (is_stored) AS stored_rows,
    count(DISTINCT event_id) FILTER (is_stored) AS stored_events,
    count(*) FILTER (NOT is_stored) AS rejected_rows
FROM (SELECT *, payload IS NULL OR json_valid(payload) AS is_stored FROM bi_events)
GROUP BY ALL
