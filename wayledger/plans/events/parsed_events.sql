-- uses: event_dedup
SELECT *, try_cast(payload AS JSON) AS doc FROM event_dedup
