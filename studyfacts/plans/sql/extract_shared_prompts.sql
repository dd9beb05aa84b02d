-- uses: texts, stand_in_answers
SELECT nct_id, min(nct_id) OVER alike AS asked_as, count(*) OVER alike AS sharing_studies,
    stand_in_answers.* EXCLUDE (criteria_text, criteria_block, extraction_path)
FROM texts JOIN stand_in_answers USING (criteria_text)
WINDOW alike AS (PARTITION BY criteria_block)
