-- uses: module_coverage, study_type_counts, phase_counts, split_method_profile, routing_check, field_accuracy, bmi_floor_histogram, label_disagreements, match_studies
SELECT report, row_number() OVER (PARTITION BY report ORDER BY lead NULLS LAST, tie NULLS LAST, nct_id) AS place,
    item, nct_id, frequency, figure
FROM (
    SELECT 'module_coverage' AS report, module_name AS item, NULL::VARCHAR AS nct_id, studies AS frequency,
        NULL::DOUBLE AS figure, -studies::DOUBLE AS lead, module_name AS tie
    FROM module_coverage
    UNION ALL SELECT 'study_type_counts', study_type, NULL, studies, NULL, -studies, study_type FROM study_type_counts
    UNION ALL SELECT 'phase_counts', phase, NULL, listings, NULL, -listings, phase FROM phase_counts
    UNION ALL SELECT 'split_method_profile', split_method, NULL, studies, NULL, -studies, split_method
        FROM split_method_profile
    UNION ALL SELECT 'routing_check', split_method, NULL, studies, NULL, -studies, split_method FROM routing_check
    UNION ALL SELECT 'field_accuracy', field, NULL, NULL, accuracy_pct, accuracy_pct, field FROM field_accuracy
    UNION ALL SELECT 'bmi_floor_histogram', NULL, NULL, studies, min_bmi, min_bmi, NULL FROM bmi_floor_histogram
    UNION ALL SELECT 'label_disagreements', field, nct_id, NULL, NULL, NULL, field FROM label_disagreements
    UNION ALL SELECT 'match_studies', title, nct_id, NULL, min_bmi, NULL, NULL FROM match_studies
)
