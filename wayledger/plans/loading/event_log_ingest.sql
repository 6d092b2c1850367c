-- uses: validated_feed
SELECT
    line_id, verdict, event_id, event_name, entity_id, occurred_at, received_at, sequence_number, event_date,
    if(verdict = 'appended', event_id IN (SELECT event_id FROM bi_events), NULL) AS already_logged
FROM validated_feed
