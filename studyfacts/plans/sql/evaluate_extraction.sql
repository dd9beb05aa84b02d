-- uses: freeze_eval_sample, extract_facts, label_cells, fact_names
WITH predictions AS (
    FROM (
        SELECT nct_id, COLUMNS('bmi|hba1c|requires|excludes')::DOUBLE
        FROM extract_facts SEMI JOIN freeze_eval_sample USING (nct_id)
    )
    UNPIVOT INCLUDE NULLS (predicted FOR field IN (COLUMNS(* EXCLUDE (nct_id))))
), cells AS (
    SELECT field, labeled IS NOT DISTINCT FROM predicted AS equal, abs(labeled - predicted) < 0.01 AS close
    FROM label_cells JOIN predictions USING (nct_id, field)
), counts AS (
    SELECT field, count(equal) AS compared, count(*) FILTER (equal OR close) AS correct
    FROM fact_names LEFT JOIN cells USING (field)
    GROUP BY ALL
    UNION ALL
    SELECT 'overall', count(*), count(*) FILTER (equal) FROM cells
)
SELECT *, round(1000 * correct / nullif(compared, 0)) / 10 AS accuracy_pct FROM counts
