-- uses: stg_reservations_scd2
SELECT
    h.reservation_id,
    h.new_status AS status,
    valid_from,
    valid_to,
    (valid_to - valid_from)::INT AS days_in_status,
    count(DISTINCT snapshot_date) AS snapshot_days,
    max(snapshot_date) AS last_seen_on
FROM stg_reservations_scd2 h
JOIN raw_reservations r
    ON r.reservation_id = h.reservation_id AND snapshot_date >= valid_from AND (is_current OR snapshot_date < valid_to)
GROUP BY h.reservation_id, h.new_status, valid_from, valid_to
