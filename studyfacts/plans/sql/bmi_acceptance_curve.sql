-- uses: extracted_trials
SELECT bmi, count(min_bmi) FILTER (NOT excludes_diabetes) AS studies, count(nct_id) AS inclusive_studies
FROM (SELECT unnest(range(30, 121)) / 2 AS bmi)
LEFT JOIN extracted_trials ON bmi BETWEEN coalesce(min_bmi, bmi) AND coalesce(max_bmi, bmi) AND NOT requires_diabetes
GROUP BY bmi
