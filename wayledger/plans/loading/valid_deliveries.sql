-- uses: logged_deliveries
SELECT * FROM logged_deliveries WHERE payload IS NULL OR json_valid(payload)
