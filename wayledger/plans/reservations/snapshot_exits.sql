-- uses: nightly_rows
SELECT * FROM (
    SELECT
        reservation_id,
        snapshot_date AS last_seen_on,
        status AS last_status,
        (SELECT min(snapshot_date) FROM raw_reservations r WHERE r.snapshot_date > n.snapshot_date) AS absent_on,
        (
            SELECT min(snapshot_date) FROM raw_reservations r
            WHERE r.snapshot_date > n.snapshot_date AND r.reservation_id = n.reservation_id
        ) AS returned_on
    FROM nightly_rows n
)
WHERE absent_on IS DISTINCT FROM returned_on
