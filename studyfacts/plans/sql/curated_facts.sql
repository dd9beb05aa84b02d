-- uses: answer_cells, load_labels
WITH implausible_rows AS (
    FROM load_labels
    WHERE hba1c_threshold > 20 OR least(min_bmi, max_bmi) < 10 OR greatest(min_bmi, max_bmi) > 80
        OR min_bmi > max_bmi OR requires_diabetes AND excludes_diabetes
), unanimous AS (
    SELECT nct_id, field, list(DISTINCT labeled) AS opinions
    FROM label_cells ANTI JOIN implausible_rows USING (sheet_name, row_no)
    WHERE is_number OR labeled IS NOT NULL
    GROUP BY ALL
    HAVING len(opinions) = 1
), cells AS (
    SELECT nct_id, field, predicted, if(opinions IS NULL, predicted, opinions[1]) AS value
    FROM answer_cells LEFT JOIN unanimous USING (nct_id, field)
    WHERE stands AND run_name = 'production'
)
SELECT nct_id,
    max(value) FILTER (field = 'min_bmi') AS min_bmi,
    max(value) FILTER (field = 'max_bmi') AS max_bmi,
    max(value) FILTER (field = 'hba1c_threshold') AS hba1c_threshold,
    max(value) FILTER (field = 'requires_diabetes') = 1 AS requires_diabetes,
    max(value) FILTER (field = 'excludes_diabetes') = 1 AS excludes_diabetes,
    max(value) FILTER (field = 'excludes_prior_bariatric_surgery') = 1 AS excludes_prior_bariatric_surgery,
    max(value) FILTER (field = 'excludes_pregnancy') = 1 AS excludes_pregnancy,
    coalesce(list(field ORDER BY field) FILTER (value IS DISTINCT FROM predicted), []) AS corrected_fields
FROM cells
GROUP BY ALL
