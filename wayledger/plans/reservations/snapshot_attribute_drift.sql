-- uses: nightly_rows
SELECT
    n.reservation_id,
    n.snapshot_date,
    n.company_id IS DISTINCT FROM p.company_id AS company_changed,
    n.traveler_id IS DISTINCT FROM p.traveler_id AS traveler_changed,
    n.amount_usd IS DISTINCT FROM p.amount_usd AS amount_changed,
    n.amount_usd - p.amount_usd AS amount_change_usd,
    n.status IS DISTINCT FROM p.status AS status_changed
FROM nightly_rows n
JOIN nightly_rows p ON p.reservation_id = n.reservation_id AND p.sighting = n.sighting - 1
WHERE company_changed OR traveler_changed OR amount_changed
