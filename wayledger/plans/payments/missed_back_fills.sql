-- uses: stg_payments_full_refresh
WITH payments AS (
    SELECT
        ifnull(payment_id, 'unassigned_' || payment_event_id) AS payment_key,
        first(reservation_id ORDER BY created_at NULLS FIRST, payment_event_id) AS reservation_id,
        first(amount_usd ORDER BY created_at NULLS FIRST, payment_event_id) AS amount_usd,
        min(created_at) AS initiated_at,
        count(*) FILTER (action = 'initiation') AS initiations,
        count(payment_id) AS ids
    FROM stg_payments_full_refresh
    GROUP BY payment_key
),
claims AS (
    SELECT u.payment_key, u.reservation_id, u.amount_usd, u.initiated_at, p.payment_key AS claimed
    FROM payments u
    LEFT JOIN payments p
        ON p.reservation_id = u.reservation_id AND p.amount_usd IS NOT DISTINCT FROM u.amount_usd
        AND p.ids > 0 AND p.initiations = 0
        AND p.initiated_at BETWEEN u.initiated_at AND u.initiated_at + INTERVAL 1 HOUR
    WHERE u.ids = 0 AND u.initiations > 0
    QUALIFY row_number() OVER (PARTITION BY u.payment_key ORDER BY p.initiated_at, p.payment_key) = 1
)
SELECT
    * EXCLUDE (claimed),
    if(row_number() OVER nearest_first = 1, claimed, NULL) AS likely_payment_key
FROM claims
WINDOW nearest_first AS (PARTITION BY claimed ORDER BY initiated_at DESC, payment_key DESC)
