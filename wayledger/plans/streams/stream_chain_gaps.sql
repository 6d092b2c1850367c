-- uses: status_chain_gaps
SELECT * FROM status_chain_gaps
