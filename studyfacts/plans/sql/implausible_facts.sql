-- uses: production_facts, load_labels
WITH problems AS (
    SELECT if(sheet_name IS NULL, 'facts', 'labels') AS source, nct_id, unnest([
        if(hba1c_threshold > 20, 'hba1c_unit', NULL),
        if(least(min_bmi, max_bmi) < 10 OR greatest(min_bmi, max_bmi) > 80, 'bmi_range', NULL),
        if(min_bmi > max_bmi, 'bounds_reversed', NULL),
        if(requires_diabetes AND excludes_diabetes, 'diabetes_conflict', NULL)
    ]) AS problem
    FROM (FROM production_facts UNION ALL BY NAME FROM load_labels)
)
SELECT *, count(*) AS affected_rows FROM problems WHERE nct_id IS NOT NULL AND problem IS NOT NULL GROUP BY ALL
