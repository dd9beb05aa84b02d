-- uses: split_criteria_strict
SELECT nct_id,
    if(needs_llm_split, 'FULL_TEXT_FALLBACK', 'SPLIT_SECTIONS') AS extraction_path,
    length(inclusion_text || exclusion_text) AS sections,
    coalesce(sections, criteria_chars) AS chars,
    nct_id NOT IN (SELECT nct_id FROM model_replies WHERE run_name = 'production') AS pending
FROM split_criteria_strict
