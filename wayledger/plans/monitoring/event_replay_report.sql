SELECT
    event_id,
    count(*) AS deliveries,
    min(received_at) AS first_received_at,
    epoch_ms(max(received_at)) - epoch_ms(min(received_at)) AS replay_span_ms,
    any_value(versions) = 1 AS is_consistent
FROM bi_events
JOIN (
    SELECT event_id, count(*) AS versions
    FROM (SELECT DISTINCT * EXCLUDE (received_at, loaded_at) FROM bi_events)
    GROUP BY event_id
) USING (event_id)
GROUP BY event_id
HAVING count(*) > 1
