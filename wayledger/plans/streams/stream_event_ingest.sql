-- uses: validated_feed
SELECT line_id, verdict, event_id, occurred_at, event_date, loaded_at FROM validated_feed
