-- uses: freeze_eval_sample
SELECT row_number() OVER (ORDER BY nct_id) AS row_no,
    nct_id, nullif(title, '') AS title, inclusion_text, exclusion_text,
    NULL::VARCHAR AS min_bmi, NULL::VARCHAR AS max_bmi, NULL::VARCHAR AS hba1c_threshold,
    NULL::VARCHAR AS requires_diabetes, NULL::VARCHAR AS excludes_diabetes,
    NULL::VARCHAR AS excludes_prior_bariatric_surgery, NULL::VARCHAR AS excludes_pregnancy
FROM freeze_eval_sample
