-- uses: payment_versions
SELECT * EXCLUDE (run, newness) FROM payment_versions
WHERE run = 0
QUALIFY newness = max(newness) OVER (PARTITION BY payment_event_id)
