-- uses: match_studies_inclusive
SELECT nct_id, title, min_bmi, max_bmi FROM match_studies_inclusive WHERE NOT (open_floor OR excludes_diabetes)
