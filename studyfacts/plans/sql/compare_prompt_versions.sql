-- uses: refined_cells, fact_names
WITH both_runs AS (
    SELECT field, earlier.matches AS before, later.matches AS after,
        earlier.predicted IS DISTINCT FROM later.predicted AS differs
    FROM paired_cells AS earlier JOIN refined_cells AS later USING (sheet_name, row_no, field)
    WHERE earlier.stands AND earlier.run_name = 'eval_first'
)
SELECT field,
    count(before) AS pairs,
    count(*) FILTER (before) AS first_correct,
    count(*) FILTER (after) AS refined_correct,
    count(*) FILTER (after > before) AS gained,
    count(*) FILTER (after < before) AS lost,
    count(*) FILTER (differs) AS changed
FROM fact_names LEFT JOIN both_runs USING (field)
GROUP BY ALL
