-- uses: flatten_replies
SELECT * EXCLUDE (run_name, call_id, called_at) FROM flatten_replies WHERE run_name = 'production'
