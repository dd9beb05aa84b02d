-- uses: texts, stand_in_answers
WITH unseen AS (
    SELECT nct_id, doc ->> '$.eligibilityModule.eligibilityCriteria' AS criteria_text FROM batch_records
    EXCEPT
    SELECT nct_id, criteria_text FROM texts
)
SELECT nct_id, md5(criteria_text) AS criteria_md5, extraction_path, COLUMNS('bmi|hba1c|requires|excludes')
FROM unseen JOIN stand_in_answers USING (criteria_text)
