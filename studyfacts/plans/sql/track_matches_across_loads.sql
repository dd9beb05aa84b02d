-- uses: stand_in_answers, sound_loads
WITH versions AS (
    FROM (FROM documents UNION ALL BY NAME FROM batch_records SEMI JOIN sound_loads USING (load_at))
    QUALIFY row_number() OVER (PARTITION BY nct_id, load_at ORDER BY source_batch DESC, file_name DESC, line_no DESC) = 1
), entries AS (
    SELECT load_at, nct_id,
        CASE WHEN 32 BETWEEN min_bmi AND coalesce(max_bmi, 32) AND NOT (requires_diabetes OR excludes_diabetes) THEN {
            title: doc ->> '$.identificationModule.briefTitle',
            overall_status: doc ->> '$.statusModule.overallStatus',
            criteria_chars: length(criteria_text),
            min_bmi: min_bmi,
            max_bmi: max_bmi
        } END AS entry
    FROM versions LEFT JOIN stand_in_answers ON criteria_text = (doc ->> '$.eligibilityModule.eligibilityCriteria')
)
SELECT load_at, nct_id,
    CASE WHEN earlier IS NULL THEN 'added' WHEN entry IS NULL THEN 'removed' ELSE 'changed' END AS change,
    unnest(coalesce(entry, earlier))
FROM (SELECT *, lag(entry) OVER (PARTITION BY nct_id ORDER BY load_at NULLS FIRST) AS earlier FROM entries)
WHERE load_at IS NOT NULL AND entry IS DISTINCT FROM earlier
