-- uses: production_facts
SELECT
    count(*) AS studies,
    count(*) FILTER (excludes_pregnancy) AS excl_pregnancy,
    count(*) FILTER (excludes_prior_bariatric_surgery) AS excl_bariatric,
    count(*) FILTER (excludes_diabetes) AS excl_diabetes,
    count(*) FILTER (requires_diabetes) AS req_diabetes,
    count(hba1c_threshold) AS has_hba1c_gate
FROM production_facts
