-- uses: texts, stand_in_answers
SELECT nct_id, stand_in_answers.* EXCLUDE (criteria_text, criteria_block)
FROM texts JOIN stand_in_answers USING (criteria_text)
