-- uses: payment_versions
-- Staging as each run leaves it, with that run as its `version`.
WITH RECURSIVE newest_stored(run, updated_at) AS (
    SELECT 0, max(updated_at) FROM payment_versions WHERE run = 0
    UNION ALL
    SELECT s.run + 1, greatest(s.updated_at, r.updated_at)
    FROM newest_stored s
    JOIN (SELECT run, max(updated_at) AS updated_at FROM payment_versions GROUP BY run) r ON r.run = s.run + 1
)
SELECT later.run AS version, v.* EXCLUDE (run, newness)
FROM payment_versions v
JOIN newest_stored later ON later.run >= v.run
LEFT JOIN newest_stored s ON s.run = v.run - 1
WHERE s.updated_at IS NULL OR v.updated_at > s.updated_at - INTERVAL 72 HOUR
QUALIFY row_number() OVER (
    PARTITION BY later.run, payment_event_id ORDER BY v.updated_at DESC NULLS LAST, v.run DESC, newness DESC
) = 1
