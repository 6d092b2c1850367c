-- uses: validated_feed
-- The log after the feed is ingested. `loaded_at` becomes a rank in which bulk rows come before feed lines.
SELECT * REPLACE (
    rank() OVER (PARTITION BY event_id ORDER BY loaded_at NULLS FIRST, line_id NULLS FIRST) AS loaded_at
)
FROM (FROM bi_events UNION ALL BY NAME FROM validated_feed WHERE verdict = 'appended')
