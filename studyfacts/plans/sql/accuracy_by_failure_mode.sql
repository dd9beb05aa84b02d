-- uses: paired_cells, split_criteria_strict
WITH slices AS (
    SELECT nct_id, unnest([
        if(needs_llm_split, 'irregular', 'clean'),
        if(regexp_matches(folded, 'insulin-dependent|type 1 diabetes'), 'subtype', NULL),
        if(contains(folded, 'mmol/mol'), 'units', NULL),
        if(contains(folded, 'bmi band'), 'bands', NULL),
        if(contains(folded, 'percentile'), 'percentile', NULL)
    ]) AS slice
    FROM texts JOIN split_criteria_strict USING (nct_id)
)
SELECT slice, field, count(*) AS pairs, count(*) FILTER (matches) AS correct,
    round(1000 * correct / pairs) / 10 AS accuracy_pct
FROM paired_cells JOIN slices USING (nct_id)
WHERE stands AND run_name = 'production' AND slice IS NOT NULL
GROUP BY slice, field
