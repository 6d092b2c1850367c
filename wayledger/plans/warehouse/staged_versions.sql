-- uses: stg_payments_full_refresh, stg_payments_incremental_merge, stream_payment_upsert
-- Staging as first built, as merged day by day, and as streamed.
SELECT 'built' AS version, * FROM stg_payments_full_refresh
UNION ALL SELECT 'merged', * FROM stg_payments_incremental_merge
UNION ALL SELECT 'streamed', * FROM stream_payment_upsert
