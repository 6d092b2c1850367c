-- uses: stg_payments_incremental_merge, stream_payment_upsert
SELECT
    f.payment_event_id,
    if(m.payment_event_id IS NULL, 'missing', 'stale') AS problem,
    CASE WHEN problem = 'stale' THEN concat_ws(
        ',',
        if(f.payment_id IS DISTINCT FROM m.payment_id, 'payment_id', NULL),
        if(f.reservation_id IS DISTINCT FROM m.reservation_id, 'reservation_id', NULL),
        if(f.action IS DISTINCT FROM m.action, 'action', NULL),
        if(f.status IS DISTINCT FROM m.status, 'status', NULL),
        if(f.amount_usd IS DISTINCT FROM m.amount_usd, 'amount_usd', NULL),
        if(f.payment_method IS DISTINCT FROM m.payment_method, 'payment_method', NULL),
        if(f.payment_policy IS DISTINCT FROM m.payment_policy, 'payment_policy', NULL),
        if(f.created_at IS DISTINCT FROM m.created_at, 'created_at', NULL),
        if(f.updated_at IS DISTINCT FROM m.updated_at, 'updated_at', NULL)
    ) END AS differing_columns,
    m.updated_at AS merged_updated_at,
    f.updated_at AS full_updated_at
FROM stream_payment_upsert f
LEFT JOIN stg_payments_incremental_merge m ON m.payment_event_id = f.payment_event_id
WHERE differing_columns IS DISTINCT FROM ''
