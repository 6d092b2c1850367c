-- uses: payment_versions
SELECT * EXCLUDE (run, newness) FROM payment_versions
QUALIFY newness = max(newness) OVER (PARTITION BY payment_event_id)
