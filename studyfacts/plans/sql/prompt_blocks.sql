-- uses: texts, stand_in_answers
SELECT nct_id, extraction_path, criteria_block FROM texts JOIN stand_in_answers USING (criteria_text)
