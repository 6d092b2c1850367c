-- uses: fct_payments_build, stg_reservations_scd2
WITH latest AS (
    SELECT reservation_id, snapshot_date, status, try_cast(amount_usd::VARCHAR AS DECIMAL(38, 9)) AS booked_usd
    FROM raw_reservations
    QUALIFY row_number() OVER (
        PARTITION BY reservation_id
        ORDER BY
            snapshot_date DESC, status DESC NULLS LAST, company_id DESC NULLS LAST, traveler_id DESC NULLS LAST,
            amount_usd DESC NULLS LAST
    ) = 1
),
companies AS (SELECT reservation_id, min(company_id) AS company FROM stg_reservations_scd2 GROUP BY ALL)
SELECT *, booked_usd - paid_usd AS balance_usd
FROM (
    SELECT
        reservation_id,
        company AS company_id,
        snapshot_date AS last_seen_on,
        status AS last_status,
        booked_usd,
        count(payment_key) AS payment_count,
        count(*) FILTER (final_status = 'failed') AS failed_payment_count,
        ifnull(sum(amount_usd) FILTER (final_status = 'succeeded'), 0) AS paid_usd,
        ifnull(sum(amount_usd) FILTER (final_status = 'refunded'), 0) AS refunded_usd
    FROM latest FULL JOIN fct_payments_build USING (reservation_id) LEFT JOIN companies USING (reservation_id)
    WHERE reservation_id IS NOT NULL
    GROUP BY ALL
)
