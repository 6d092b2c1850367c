-- uses: staged_by_run
SELECT * EXCLUDE (version) FROM staged_by_run QUALIFY version = max(version) OVER ()
