SELECT
    event_id,
    source_service,
    received_at,
    epoch_ms(received_at) - epoch_ms(occurred_at) AS receipt_lag_ms,
    epoch_ms(loaded_at) - epoch_ms(received_at) AS load_lag_ms,
    receipt_lag_ms > 300000 AS is_late
FROM bi_events
