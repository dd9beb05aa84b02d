-- uses: split_criteria_strict
SELECT nct_id, title, inclusion_text, exclusion_text
FROM split_criteria_strict JOIN build_trials USING (nct_id)
WHERE NOT needs_llm_split
QUALIFY row_number() OVER (ORDER BY md5(nct_id), nct_id) <= 30
