-- uses: extract_facts, loaded_facts
SELECT *, 1 AS run_no FROM extract_facts
UNION ALL
SELECT * EXCLUDE (criteria_text), 2 FROM loaded_facts ANTI JOIN extract_facts USING (nct_id)
