-- uses: build_trials
FROM (
    SELECT unnest([
        if(list_has_any(phases, ['PHASE3', 'PHASE4']), 'late_phase', NULL),
        if(overall_status IN ('RECRUITING', 'COMPLETED'), 'open_or_done', NULL),
        if(list_contains(phases, 'PHASE2') AND overall_status = 'RECRUITING' AND study_type = 'INTERVENTIONAL',
            'recruiting_phase2', NULL)
    ]) AS filter_name, nct_id, study_type, overall_status, phases
    FROM build_trials
)
WHERE filter_name IS NOT NULL
