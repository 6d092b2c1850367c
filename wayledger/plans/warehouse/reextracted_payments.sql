SELECT * FROM raw_payments_reextract
