-- uses: answer_cells
WITH steps AS (
    SELECT run_name, nct_id, field, predicted IS DISTINCT FROM lag(predicted) OVER series AS flipped
    FROM answer_cells
    WHERE valid
    WINDOW series AS (PARTITION BY run_name, nct_id, field ORDER BY called_at, call_id)
    QUALIFY row_number() OVER series > 1
)
SELECT run_name, field,
    count(DISTINCT nct_id) AS studies,
    count(DISTINCT nct_id) FILTER (flipped) AS unstable_studies,
    count(*) AS comparisons,
    count(*) FILTER (flipped) AS flips
FROM steps
GROUP BY ALL
