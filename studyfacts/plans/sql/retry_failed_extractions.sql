-- uses: production_facts, extract_facts
SELECT * EXCLUDE (valid), if(valid, 'kept', 'no_prompt') AS outcome
FROM production_facts
WHERE valid OR nct_id NOT IN (SELECT nct_id FROM texts)
UNION ALL
SELECT * EXCLUDE (extraction_path), if(requires_diabetes IS NULL, 'failed_again', 'recovered')
FROM extract_facts
WHERE nct_id IN (SELECT nct_id FROM production_facts WHERE NOT valid)
