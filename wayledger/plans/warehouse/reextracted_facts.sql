-- uses: reextracted_payments as raw_payments, fct_payments_build
SELECT * FROM fct_payments_build
