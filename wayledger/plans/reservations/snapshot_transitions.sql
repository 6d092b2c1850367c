-- uses: nightly_rows
SELECT
    n.reservation_id,
    n.snapshot_date AS observed_on,
    p.snapshot_date AS previous_seen_on,
    p.status AS previous_status,
    n.status AS new_status,
    n.sighting = 1 AS is_first_sight,
    (n.snapshot_date - p.snapshot_date - 1)::INT AS unobserved_days
FROM nightly_rows n
LEFT JOIN nightly_rows p ON p.reservation_id = n.reservation_id AND p.sighting = n.sighting - 1
WHERE n.status IS DISTINCT FROM p.status
