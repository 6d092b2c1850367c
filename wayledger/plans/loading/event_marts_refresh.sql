-- uses: period_deliveries as bi_events, parsed_events, check_payload_contract, funnel_progress
WITH traffic AS (
    SELECT period, count(*) AS deliveries, count(line_id) > 0 AS was_refreshed FROM bi_events GROUP BY period
),
events AS (
    SELECT
        period,
        count(*) AS event_count,
        count(*) FILTER (epoch_ms(received_at) - epoch_ms(occurred_at) > 300000) AS late_events,
        count(*) FILTER (event_id IN (SELECT event_id FROM check_payload_contract)) AS bad_payload_events,
        sum(try_cast(doc ->> '$.amount_usd' AS DECIMAL(38, 9))) FILTER (
            event_name = 'payment_charged' AND environment = 'prod'
        ) AS charged_usd
    FROM parsed_events
    GROUP BY period
)
SELECT
    period.grain, period.period_start, deliveries, event_count, late_events, bad_payload_events, charged_usd,
    count(*) FILTER (last_step >= 1) AS searched,
    count(*) FILTER (last_step >= 2) AS booked,
    count(*) FILTER (last_step >= 3) AS approved,
    count(*) FILTER (last_step >= 4) AS paid,
    was_refreshed
FROM traffic JOIN events USING (period) LEFT JOIN funnel_progress ON correlation_id.period = period
GROUP BY ALL
