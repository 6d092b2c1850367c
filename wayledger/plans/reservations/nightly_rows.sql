SELECT
    * REPLACE (try_cast(amount_usd::VARCHAR AS DECIMAL(38, 9)) AS amount_usd),
    row_number() OVER (PARTITION BY reservation_id ORDER BY snapshot_date) AS sighting
FROM (
    SELECT DISTINCT ON (reservation_id, snapshot_date) * FROM raw_reservations
    ORDER BY
        reservation_id, snapshot_date, status DESC NULLS LAST, company_id DESC NULLS LAST,
        traveler_id DESC NULLS LAST, amount_usd DESC NULLS LAST
)
