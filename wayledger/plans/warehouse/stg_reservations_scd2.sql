-- uses: nightly_rows, snapshot_transitions
SELECT
    t.reservation_id,
    t.previous_status,
    t.new_status,
    t.observed_on AS valid_from,
    min(later.observed_on) AS valid_to,
    count(later.observed_on) = 0 AS is_current,
    n.company_id,
    n.traveler_id,
    n.amount_usd
FROM snapshot_transitions t
JOIN nightly_rows n ON n.reservation_id = t.reservation_id AND n.snapshot_date = t.observed_on
LEFT JOIN snapshot_transitions later
    ON later.reservation_id = t.reservation_id AND later.observed_on > t.observed_on
GROUP BY ALL
