-- uses: payment_versions
WITH needs AS (
    SELECT
        CASE
            WHEN newest IS NULL OR updated_at > newest THEN 0
            ELSE (epoch_us(newest) - epoch_us(updated_at)) // 86400000000 + 1
        END AS lookback_days
    FROM (
        SELECT updated_at, (SELECT max(updated_at) FROM payment_versions e WHERE e.run < v.run) AS newest
        FROM payment_versions v
        WHERE run > 0
    )
)
SELECT
    lookback_days,
    count(*) AS extract_rows,
    (SELECT avg((coalesce(o.lookback_days, 1e18) <= n.lookback_days)::INT) FROM needs o) AS admitted_share
FROM needs n
GROUP BY lookback_days
