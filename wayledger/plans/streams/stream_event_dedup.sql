-- uses: event_dedup
SELECT * EXCLUDE (received_at, loaded_at) FROM event_dedup
