-- uses: warehouse_incremental_run, reextracted_facts
SELECT
    payment_key,
    CASE WHEN before IS NULL THEN 'added' WHEN after IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
    if(change_type = 'changed', array_to_string([
        name FOR name IN json_keys(to_json(before))
        IF (to_json(before) ->> name) IS DISTINCT FROM (to_json(after) ->> name)
    ], ','), NULL) AS differing_columns,
    before.final_status AS status_before,
    after.final_status AS status_after,
    if(status_after = 'succeeded', ifnull(after.amount_usd, 0), 0)
        - if(status_before = 'succeeded', ifnull(before.amount_usd, 0), 0) AS revenue_change
FROM (SELECT payment_key, facts AS before FROM warehouse_incremental_run facts)
FULL JOIN (SELECT payment_key, facts AS after FROM reextracted_facts facts) USING (payment_key)
WHERE before IS DISTINCT FROM after
