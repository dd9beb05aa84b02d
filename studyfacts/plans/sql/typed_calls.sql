-- uses: judged_calls
SELECT run_name, nct_id, call_id, called_at, valid,
    unnest(from_json(coalesce(facts, '{}'), '{
        "min_bmi": "DOUBLE", "max_bmi": "DOUBLE", "hba1c_threshold": "DOUBLE",
        "requires_diabetes": "BOOLEAN", "excludes_diabetes": "BOOLEAN",
        "excludes_prior_bariatric_surgery": "BOOLEAN", "excludes_pregnancy": "BOOLEAN"
    }'))
FROM judged_calls
