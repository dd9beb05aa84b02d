-- uses: typed_calls
SELECT * FROM typed_calls
QUALIFY row_number() OVER (PARTITION BY run_name, nct_id ORDER BY called_at, call_id) = 1
