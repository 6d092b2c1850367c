-- uses: logged_deliveries
-- Each delivery once for its day and once for its week, under ids that no other period shares.
SELECT * REPLACE (
    {'period': period, 'id': event_id} AS event_id,
    if(correlation_id IS NULL, NULL, {'period': period, 'id': correlation_id}) AS correlation_id
)
FROM (
    SELECT *, {'grain': grain, 'period_start': date_trunc(grain, timezone('UTC', occurred_at))::DATE} AS period
    FROM (SELECT *, unnest(['day', 'week']) AS grain FROM logged_deliveries)
)
