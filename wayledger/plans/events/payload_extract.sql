-- uses: parsed_events
SELECT event_id, event_name, environment, try_cast(doc ->> '$.price.amount' AS DECIMAL(38, 9)) AS value
FROM parsed_events
