-- uses: extracted_trials
WITH names AS (
    SELECT nct_id, 'condition' AS kind, unnest(conditions) AS name FROM extracted_trials
    UNION ALL
    SELECT nct_id, 'intervention', unnest([each.name FOR each IN interventions]) FROM extracted_trials
    UNION ALL
    SELECT nct_id, 'phase', unnest(phases) FROM extracted_trials
), topics AS (
    SELECT DISTINCT nct_id, kind, trim(translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' ') AS topic
    FROM names
), floors AS (
    SELECT *, count(min_bmi) OVER (PARTITION BY kind, topic, min_bmi) AS alike
    FROM topics JOIN production_facts USING (nct_id)
    WHERE topic <> ''
)
SELECT kind, topic,
    count(*) AS studies,
    count(*) FILTER (excludes_diabetes) AS excl_diabetes,
    count(*) FILTER (requires_diabetes) AS req_diabetes,
    first(min_bmi ORDER BY alike DESC, min_bmi) AS usual_min_bmi
FROM floors
GROUP BY ALL
