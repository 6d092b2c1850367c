SELECT
    'raw_payments' AS table_name,
    id AS key_id,
    NULL::DATE AS snapshot_date,
    count(*) AS row_count,
    count(DISTINCT p) AS distinct_rows
FROM raw_payments p
GROUP BY id
HAVING count(*) > 1
UNION ALL
SELECT 'raw_reservations', reservation_id, snapshot_date, count(*), count(DISTINCT r)
FROM raw_reservations r
GROUP BY reservation_id, snapshot_date
HAVING count(*) > 1
