SELECT table_name, export_date, count(*) AS source_rows, count(*) AS exported_rows, count(DISTINCT id) AS exported_keys
FROM (
    SELECT 'raw_payments' AS table_name, timezone('UTC', created_at)::DATE AS export_date, id FROM raw_payments
    UNION ALL SELECT 'bi_events', timezone('UTC', occurred_at)::DATE, event_id FROM bi_events
    UNION ALL SELECT 'raw_reservations', snapshot_date, reservation_id FROM raw_reservations
)
GROUP BY ALL
