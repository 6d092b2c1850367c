-- uses: stg_reservations_scd2
-- The fact table for each `version` of staging in `staged_versions`, which the using file provides.
WITH interactions AS (
    SELECT *, ifnull(payment_id, 'unassigned_' || payment_event_id) AS payment_key FROM staged_versions
),
payments AS (
    SELECT unnest(last(i ORDER BY updated_at NULLS FIRST, payment_event_id)), min(created_at) AS initiated_at
    FROM interactions i
    GROUP BY i.version, i.payment_key
)
SELECT
    version,
    payment_key,
    reservation_id,
    (SELECT min(company_id) FROM stg_reservations_scd2 h WHERE h.reservation_id = p.reservation_id) AS company_id,
    status AS final_status,
    action AS final_action,
    amount_usd,
    payment_method,
    payment_policy,
    initiated_at,
    updated_at AS resolved_at,
    payment_id IS NULL AS is_unresolved,
    EXISTS (
        FROM payments f
        WHERE f.version = p.version AND f.reservation_id = p.reservation_id AND f.payment_key != p.payment_key
            AND f.status = 'failed'
            AND epoch_us(p.initiated_at) - epoch_us(f.updated_at) BETWEEN 1 AND 86400000000
    ) AS had_failed_attempt_prior_24h
FROM payments p
