-- uses: extracted_trials
SELECT grouped_by,
    if(grouped_by IN ('both', 'sponsor_class'), sponsor_class, NULL) AS sponsor_class,
    if(grouped_by IN ('both', 'study_type'), study_type, NULL) AS study_type,
    count(*) AS studies,
    count(*) FILTER (excludes_pregnancy) AS excl_pregnancy,
    count(*) FILTER (excludes_prior_bariatric_surgery) AS excl_bariatric,
    count(*) FILTER (excludes_diabetes) AS excl_diabetes,
    count(*) FILTER (requires_diabetes) AS req_diabetes,
    count(hba1c_threshold) AS has_hba1c_gate,
    coalesce(sum(enrollment), 0)::BIGINT AS enrollment
FROM (SELECT *, unnest(['both', 'sponsor_class', 'study_type', 'total']) AS grouped_by FROM extracted_trials)
GROUP BY 1, 2, 3
