-- The fields of each well-formed line of both exports.
SELECT
    *,
    CASE WHEN regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),)*') THEN [
        nullif(if(field ^@ '"', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] END AS f
FROM (
    SELECT 'payments' AS export, * FROM payment_csv_lines
    UNION ALL SELECT 'reservations', * FROM reservation_csv_lines
)
WHERE raw_line != ''
