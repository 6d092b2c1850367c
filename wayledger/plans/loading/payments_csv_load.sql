-- uses: csv_fields
WITH validated AS (
    SELECT
        file_name,
        raw_line,
        {
            id: f[1], payment_id: f[2], reservation_id: f[3], action: f[4], status: f[5],
            amount_usd: if(regexp_full_match(f[6], '[-+.\deE]+'), try_cast(f[6] AS DOUBLE), NULL),
            payment_method: f[7], payment_policy: f[8],
            created_at: timezone('UTC', if(length(f[9]) = 19, try_strptime(f[9], '%Y-%m-%d %H:%M:%S'), NULL)),
            updated_at: timezone('UTC', if(length(f[10]) = 19, try_strptime(f[10], '%Y-%m-%d %H:%M:%S'), NULL))
        } AS typed,
        CASE
            WHEN len(f) IS DISTINCT FROM 10 THEN 'bad_shape'
            WHEN f[6] IS NOT NULL AND typed['amount_usd'] IS NULL
                OR f[9] IS NOT NULL AND typed['created_at'] IS NULL
                OR f[10] IS NOT NULL AND typed['updated_at'] IS NULL THEN 'bad_type'
            WHEN f[1] IS NULL THEN 'missing_key'
            ELSE 'loaded'
        END AS verdict
    FROM csv_fields
    WHERE export = 'payments' AND raw_line != 'id,payment_id,reservation_id,action,status,amount_usd,'
        || 'payment_method,payment_policy,created_at,updated_at'
)
SELECT
    file_name,
    verdict,
    unnest(if(verdict = 'loaded', typed, NULL)),
    if(verdict = 'loaded', NULL, raw_line) AS rejected_line
FROM validated
