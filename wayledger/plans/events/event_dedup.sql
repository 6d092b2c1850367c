SELECT * FROM bi_events
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at NULLS FIRST, loaded_at NULLS FIRST) = 1
