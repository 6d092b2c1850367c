-- uses: calendar_days, stg_reservations_scd2
SELECT *, (SELECT count(*) FROM stg_reservations_scd2 WHERE valid_from = next_snapshot_date) AS transitions_after
FROM (
    SELECT
        day AS missing_date,
        (SELECT max(snapshot_date) FROM raw_reservations WHERE snapshot_date < day) AS previous_snapshot_date,
        (SELECT min(snapshot_date) FROM raw_reservations WHERE snapshot_date > day) AS next_snapshot_date
    FROM calendar_days
    WHERE day NOT IN (SELECT snapshot_date FROM raw_reservations)
)
