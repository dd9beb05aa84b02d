-- uses: answer_cells, texts
WITH answers AS (
    SELECT *, count(*) OVER (PARTITION BY criteria_text, field, predicted) AS alike
    FROM answer_cells JOIN texts USING (nct_id)
    WHERE stands AND valid AND run_name = 'production'
), shared AS (
    SELECT field, count(*) AS size, size - max(alike) AS dissent FROM answers GROUP BY criteria_text, field
)
SELECT field, count(*) AS shared_texts, sum(size)::BIGINT AS studies,
    count(*) FILTER (dissent > 0) AS conflicting_texts, sum(dissent)::BIGINT AS outvoted
FROM shared
WHERE size > 1
GROUP BY ALL
