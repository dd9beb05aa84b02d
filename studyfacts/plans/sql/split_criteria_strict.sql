-- uses: split_criteria_lenient
SELECT *, false AS needs_llm_split FROM split_criteria_lenient WHERE split_method = 'BOTH_HEADERS'
UNION ALL
SELECT nct_id, criteria_text, criteria_chars, NULL, NULL, 'IRREGULAR', true
FROM split_criteria_lenient
WHERE split_method <> 'BOTH_HEADERS'
