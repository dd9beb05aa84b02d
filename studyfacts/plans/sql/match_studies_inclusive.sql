-- uses: extracted_trials
SELECT nct_id, title, min_bmi, max_bmi, min_bmi IS NULL AS open_floor, excludes_diabetes
FROM extracted_trials
WHERE 32 BETWEEN coalesce(min_bmi, 32) AND coalesce(max_bmi, 32) AND NOT requires_diabetes
