-- uses: payment_measures, stg_reservations_scd2
SELECT payment_key, p.reservation_id, initiated_date, new_status AS reservation_status, valid_from AS status_valid_from
FROM payment_measures p
LEFT JOIN stg_reservations_scd2 h
    ON h.reservation_id = p.reservation_id
    AND valid_from <= initiated_date AND (is_current OR initiated_date < valid_to)
WHERE version = 'built'
