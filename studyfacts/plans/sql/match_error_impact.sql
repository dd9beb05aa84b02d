-- uses: screenings, load_labels
WITH labelled AS (
    SELECT nct_id, label.min_bmi, label.max_bmi,
        coalesce(label.requires_diabetes, study.requires_diabetes) AS needs_diabetes,
        coalesce(label.excludes_diabetes, study.excludes_diabetes) AS bars_diabetes,
        coalesce(label.excludes_prior_bariatric_surgery, study.excludes_prior_bariatric_surgery) AS bars_surgery,
        coalesce(label.excludes_pregnancy, study.excludes_pregnancy) AS bars_pregnancy
    FROM load_labels AS label JOIN eligibility_table AS study USING (nct_id)
    WHERE fact_state = 'extracted'
    QUALIFY row_number() OVER (PARTITION BY nct_id ORDER BY sheet_name, row_no) = 1
), judged AS (
    SELECT nct_id, patient_id, fits IS TRUE AS offered, (
        by_age AND by_sex
        AND (min_bmi IS NULL OR bmi >= min_bmi AND NOT isnan(bmi)) AND (max_bmi IS NULL OR bmi <= max_bmi)
        AND (has_diabetes OR NOT needs_diabetes)
        AND (has_diabetes AND bars_diabetes OR had_bariatric_surgery AND bars_surgery OR is_pregnant AND bars_pregnancy)
            IS NOT TRUE
    ) IS TRUE AS deserved
    FROM labelled LEFT JOIN (FROM screenings JOIN patients USING (patient_id)) USING (nct_id)
)
SELECT nct_id,
    count(patient_id) FILTER (offered AND deserved) AS rightly_offered,
    count(patient_id) FILTER (offered AND NOT deserved) AS wrongly_offered,
    count(patient_id) FILTER (deserved AND NOT offered) AS wrongly_refused
FROM judged
GROUP BY ALL
