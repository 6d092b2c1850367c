-- uses: stg_payments_incremental_merge
SELECT
    payment_event_id, payment_key, reservation_id, action, status, amount_usd, created_at, updated_at,
    bool_and(is_deleted) OVER (PARTITION BY payment_key) AS whole_payment_deleted
FROM (
    SELECT
        *,
        ifnull(payment_id, 'unassigned_' || payment_event_id) AS payment_key,
        payment_event_id NOT IN (SELECT id FROM raw_payments_reextract) AS is_deleted
    FROM stg_payments_incremental_merge
)
QUALIFY is_deleted
