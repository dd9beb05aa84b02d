-- uses: stand_in_answers
WITH merged AS (
    FROM (FROM documents UNION ALL BY NAME FROM page_elements WHERE is_new)
    QUALIFY row_number() OVER (PARTITION BY nct_id ORDER BY is_new NULLS LAST, source_batch DESC) = 1
)
SELECT nct_id, doc ->> '$.identificationModule.briefTitle' AS title, min_bmi, max_bmi, extraction_path, source_batch
FROM merged JOIN stand_in_answers ON criteria_text = (doc ->> '$.eligibilityModule.eligibilityCriteria')
WHERE 32 BETWEEN min_bmi AND coalesce(max_bmi, 32) AND NOT (requires_diabetes OR excludes_diabetes)
