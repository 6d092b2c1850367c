-- uses: lifecycle_events, fct_payments_build
SELECT
    coalesce(entity_id, p.payment_key) AS payment_key,
    log_status,
    final_status AS source_status,
    CASE
        WHEN entity_id IS NULL THEN 'missing_in_log'
        WHEN p.payment_key IS NULL THEN 'missing_in_source'
        WHEN log_status = final_status THEN 'match'
        WHEN log_status IN ('initiated', 'pending') AND final_status IN ('initiated', 'pending') THEN 'match'
        ELSE 'mismatch'
    END AS outcome,
    try_cast(last_charge ->> '$.amount_usd' AS DECIMAL(38, 9)) AS log_amount_usd,
    amount_usd AS source_amount_usd,
    abs(log_amount_usd - amount_usd) >= 0.01 AS amount_differs
FROM (
    SELECT
        entity_id,
        arg_max(new_status, place) AS log_status,
        arg_max_null(doc, place) FILTER (event_name = 'payment_charged') AS last_charge
    FROM lifecycle_events
    WHERE entity_type = 'payment'
    GROUP BY entity_id
)
FULL JOIN fct_payments_build p ON p.payment_key = entity_id
