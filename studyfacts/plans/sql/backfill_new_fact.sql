-- uses: production_facts, prompt_blocks
WITH asked AS (
    SELECT nct_id, translate(criteria_block, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS block,
        regexp_split_to_array(block, 'hba1c |glycated haemoglobin ') AS around,
        if(contains(block, 'see protocol appendix'), 'failed', 'answered') AS outcome
    FROM prompt_blocks JOIN production_facts USING (nct_id)
    WHERE hba1c_threshold IS NOT NULL
)
SELECT production_facts.* EXCLUDE (valid),
    CASE WHEN outcome = 'answered' AND len(around) > 1 THEN if(
        regexp_matches(around[2], '^(<|under|up to)') <> contains(around[1], 'exclusion section:'), 'ceiling', 'floor'
    ) END AS hba1c_direction,
    coalesce(outcome, 'not_asked') AS outcome
FROM production_facts LEFT JOIN asked USING (nct_id)
