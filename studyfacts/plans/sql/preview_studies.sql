-- uses: build_trials
SELECT nct_id, title, study_type, phases, overall_status, conditions, min_age_raw, max_age_raw, sex,
    healthy_volunteers
FROM build_trials
ORDER BY nct_id
LIMIT 20
