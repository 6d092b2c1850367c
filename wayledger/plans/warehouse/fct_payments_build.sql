-- uses: fact_versions
SELECT * EXCLUDE (version) FROM fact_versions WHERE version = 'built'
