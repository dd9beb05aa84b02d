-- uses: split_criteria_lenient
SELECT nct_id, split_method, criteria_text FROM split_criteria_lenient WHERE split_method <> 'BOTH_HEADERS'
