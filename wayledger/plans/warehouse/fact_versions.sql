-- uses: staged_versions, versioned_facts
SELECT * FROM versioned_facts
