-- uses: calendar_days, stg_reservations_scd2
SELECT
    day AS status_date,
    new_status AS status,
    count(*) FILTER (is_current OR day < valid_to) AS reservation_count,
    count(*) FILTER (day = valid_from) AS entered,
    count(*) FILTER (day = valid_to) AS exited
FROM calendar_days
JOIN stg_reservations_scd2 ON day >= valid_from AND (is_current OR day <= valid_to)
GROUP BY ALL
