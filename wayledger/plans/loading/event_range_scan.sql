SELECT * FROM bi_events
WHERE occurred_at >= TIMESTAMPTZ '2026-07-23 00:00:00+00' AND occurred_at < TIMESTAMPTZ '2026-07-26 00:00:00+00'
