-- uses: split_criteria_lenient, load_labels
SELECT nct_id, split_method, study_type, greatest(count(*) OVER stratum / 30, 1) AS weight
FROM split_criteria_lenient JOIN build_trials USING (nct_id) ANTI JOIN load_labels USING (nct_id)
WINDOW stratum AS (PARTITION BY split_method, study_type)
QUALIFY row_number() OVER (stratum ORDER BY md5(nct_id), nct_id) <= 30
