-- uses: stg_payments_full_refresh
SELECT
    payment_event_id,
    rule_name,
    if(rule_name = 'payment_id_missing', 'warn', 'error') AS severity,
    payment_id, reservation_id, action, status, amount_usd
FROM (
    SELECT *, unnest([
        if(reservation_id IS NULL, 'reservation_missing', NULL),
        if(status NOT IN ('pending', 'processing', 'succeeded', 'failed', 'refunded'), 'status_unknown', NULL),
        if(action NOT IN ('initiation', 'callback', 'resolution'), 'action_unknown', NULL),
        if(amount_usd < 0, 'amount_negative', NULL),
        if(payment_id IS NULL AND action != 'initiation', 'payment_id_missing', NULL)
    ]) AS rule_name
    FROM stg_payments_full_refresh
)
WHERE rule_name IS NOT NULL
