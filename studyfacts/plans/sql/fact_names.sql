SELECT unnest([
    'min_bmi', 'max_bmi', 'hba1c_threshold',
    'requires_diabetes', 'excludes_diabetes', 'excludes_prior_bariatric_surgery', 'excludes_pregnancy'
]) AS field
