-- uses: reservations_csv_load
SELECT * EXCLUDE (file_name, verdict, rejected_line) FROM reservations_csv_load WHERE verdict = 'loaded'
