-- uses: exported_snapshots
WITH nights AS (
    SELECT DISTINCT ON (reservation_id, snapshot_date) *
    FROM (
        FROM raw_reservations
        UNION ALL
        FROM exported_snapshots WHERE snapshot_date > ALL (SELECT DISTINCT snapshot_date FROM raw_reservations)
    )
    ORDER BY
        reservation_id, snapshot_date, status DESC NULLS LAST, company_id DESC NULLS LAST,
        traveler_id DESC NULLS LAST, amount_usd DESC NULLS LAST
),
changes AS (
    SELECT n.*, p.status AS previous_status
    FROM nights n
    ASOF LEFT JOIN nights p ON p.reservation_id = n.reservation_id AND p.snapshot_date < n.snapshot_date
    WHERE n.status IS DISTINCT FROM p.status
)
SELECT
    c.reservation_id,
    c.previous_status,
    c.status AS new_status,
    c.snapshot_date AS valid_from,
    later.snapshot_date AS valid_to,
    later.snapshot_date IS NULL AS is_current,
    c.company_id,
    c.traveler_id,
    try_cast(c.amount_usd::VARCHAR AS DECIMAL(38, 9)) AS amount_usd
FROM changes c
ASOF LEFT JOIN changes later ON later.reservation_id = c.reservation_id AND later.snapshot_date > c.snapshot_date
