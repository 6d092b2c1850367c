-- uses: exported_snapshots
SELECT * FROM raw_reservations ANTI JOIN exported_snapshots USING (snapshot_date)
UNION ALL
SELECT * FROM exported_snapshots
