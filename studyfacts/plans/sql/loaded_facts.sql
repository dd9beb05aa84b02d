-- uses: loaded_documents, stand_in_answers
SELECT nct_id, stand_in_answers.* EXCLUDE (criteria_block)
FROM loaded_documents JOIN stand_in_answers ON criteria_text = (doc ->> '$.eligibilityModule.eligibilityCriteria')
