-- Every delivered version of an interaction, cleaned. Run 0 is the full extract, and `newness` ranks
-- an interaction's versions.
SELECT
    *,
    row_number() OVER (
        PARTITION BY payment_event_id
        ORDER BY
            updated_at NULLS FIRST, payment_id NULLS FIRST, reservation_id NULLS FIRST, action NULLS FIRST,
            status NULLS FIRST, amount_usd NULLS FIRST, payment_method NULLS FIRST,
            payment_policy NULLS FIRST, created_at NULLS FIRST
    ) AS newness
FROM (
    SELECT
        id AS payment_event_id,
        * EXCLUDE (id) REPLACE (
            nullif(payment_id, '') AS payment_id,
            try_cast(amount_usd::VARCHAR AS DECIMAL(38, 9)) AS amount_usd
        )
    FROM (
        SELECT *, 0 AS run FROM raw_payments
        UNION ALL
        SELECT * EXCLUDE (extract_date), dense_rank() OVER (ORDER BY extract_date) FROM raw_payment_updates
    )
)
