-- uses: label_cells
SELECT sheet_name, row_no, nct_id,
    max(labeled) FILTER (field = 'min_bmi') AS min_bmi,
    max(labeled) FILTER (field = 'max_bmi') AS max_bmi,
    max(labeled) FILTER (field = 'hba1c_threshold') AS hba1c_threshold,
    max(labeled) FILTER (field = 'requires_diabetes') = 1 AS requires_diabetes,
    max(labeled) FILTER (field = 'excludes_diabetes') = 1 AS excludes_diabetes,
    max(labeled) FILTER (field = 'excludes_prior_bariatric_surgery') = 1 AS excludes_prior_bariatric_surgery,
    max(labeled) FILTER (field = 'excludes_pregnancy') = 1 AS excludes_pregnancy
FROM label_cells
GROUP BY ALL
