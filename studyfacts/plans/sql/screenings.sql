-- uses: eligibility_table
-- Each patient with each study that has valid facts, and the outcome of its four tests.
SELECT patient_id, main_condition, nct_id, overall_status = 'RECRUITING' AS recruiting,
    (min_bmi IS NULL OR bmi >= min_bmi AND NOT isnan(bmi)) AND (max_bmi IS NULL OR bmi <= max_bmi) AS by_bmi,
    (min_age_years IS NULL OR age_years >= min_age_years)
        AND (max_age_years IS NULL OR age_years <= max_age_years) AS by_age,
    study.sex IS NULL OR study.sex IN ('ALL', patients.sex) AS by_sex,
    (has_diabetes OR NOT requires_diabetes) AND (
        has_diabetes AND excludes_diabetes
        OR had_bariatric_surgery AND excludes_prior_bariatric_surgery
        OR is_pregnant AND excludes_pregnancy
    ) IS NOT TRUE AS by_history,
    by_bmi AND by_age AND by_sex AND by_history AS fits
FROM patients JOIN eligibility_table AS study ON fact_state = 'extracted'
