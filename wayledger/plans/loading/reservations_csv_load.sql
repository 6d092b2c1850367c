-- uses: csv_fields
WITH validated AS (
    SELECT
        file_name,
        raw_line,
        {
            reservation_id: f[1], status: f[2], company_id: f[3], traveler_id: f[4],
            amount_usd: if(regexp_full_match(f[5], '[-+.\deE]+'), try_cast(f[5] AS DOUBLE), NULL),
            snapshot_date: if(length(f[6]) = 10, try_strptime(f[6], '%Y-%m-%d'), NULL)::DATE
        } AS typed,
        CASE
            WHEN len(f) IS DISTINCT FROM 6 THEN 'bad_shape'
            WHEN f[5] IS NOT NULL AND typed['amount_usd'] IS NULL
                OR f[6] IS NOT NULL AND typed['snapshot_date'] IS NULL THEN 'bad_type'
            WHEN f[1] IS NULL OR f[6] IS NULL THEN 'missing_key'
            ELSE 'loaded'
        END AS verdict
    FROM csv_fields
    WHERE export = 'reservations'
        AND raw_line != 'reservation_id,status,company_id,traveler_id,amount_usd,snapshot_date'
)
SELECT
    file_name,
    verdict,
    unnest(if(verdict = 'loaded', typed, NULL)),
    if(verdict = 'loaded', NULL, raw_line) AS rejected_line
FROM validated
