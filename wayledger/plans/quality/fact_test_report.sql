-- uses: warehouse_build_and_test
SELECT * EXCLUDE (table_rows, run_ok) FROM warehouse_build_and_test WHERE starts_with(table_name, 'fct_')
