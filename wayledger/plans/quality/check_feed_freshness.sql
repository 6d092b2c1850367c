SELECT
    *,
    epoch_ms(TIMESTAMPTZ '2026-08-01 00:00:00+00') - epoch_ms(latest_at) AS age_ms,
    age_ms IS NULL OR age_ms > 86400000 AS is_stale
FROM (
    SELECT 'bi_events' AS table_name, source_service, max(loaded_at) AS latest_at FROM bi_events GROUP BY ALL
    UNION ALL SELECT 'raw_payments', NULL, max(updated_at) FROM raw_payments
    UNION ALL SELECT 'raw_reservations', NULL, timezone('UTC', max(snapshot_date)::TIMESTAMP) FROM raw_reservations
)
