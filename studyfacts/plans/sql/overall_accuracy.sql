-- uses: refined_cells
SELECT count(*) // 7 AS pairs, count(*) AS total_fields, count(*) FILTER (equal) AS correct,
    round(1000 * correct / nullif(total_fields, 0)) / 10 AS accuracy_pct
FROM refined_cells
