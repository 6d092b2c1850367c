-- uses: parsed_events, payload_members
WITH scalars AS (
    SELECT
        *,
        try_cast(text AS DECIMAL(38, 9)) AS amount,
        if(try_cast(text AS DOUBLE) % 1 = 0, try_cast(amount AS BIGINT), NULL) AS whole,
        if(regexp_full_match(text, '\d{4}-\d\d-\d\d'), try_cast(text AS DATE), NULL) AS day
    FROM (
        SELECT event_id, '$.' || field_name AS path, text FROM payload_members
        WHERE json_type NOT IN ('object', 'array')
        UNION ALL
        SELECT event_id, 'stars', doc ->> '$.filters.stars' FROM parsed_events
    )
)
SELECT
    event_id,
    event_name,
    environment,
    max(text) FILTER (path = '$.destination') AS destination,
    max(day) FILTER (path = '$.check_in') AS check_in,
    max(day) FILTER (path = '$.check_out') AS check_out,
    max(whole) FILTER (path = '$.results_count') AS results_count,
    max(whole) FILTER (path = 'stars') AS filter_stars,
    max(text) FILTER (path = '$.search_id') AS search_id,
    max(whole) FILTER (path = '$.position_in_results') AS position_in_results,
    max(amount) FILTER (path = '$.price_shown_usd') AS price_shown_usd,
    max(text) FILTER (path = '$.hotel_id') AS hotel_id,
    max(amount) FILTER (path = '$.total_usd') AS total_usd,
    max(text = 'true') FILTER (path = '$.approval_required' AND text IN ('true', 'false')) AS approval_required,
    max(text) FILTER (path = '$.reservation_id') AS reservation_id,
    max(amount) FILTER (path = '$.amount_usd') AS amount_usd,
    max(text) FILTER (path = '$.payment_policy') AS payment_policy
FROM parsed_events JOIN scalars USING (event_id)
GROUP BY ALL
