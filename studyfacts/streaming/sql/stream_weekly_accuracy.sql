-- uses: paired_cells
SELECT date_trunc('week', called_at)::DATE AS week_start, field, count(*) AS pairs,
    count(*) FILTER (matches) AS correct, round(1000 * correct / pairs) / 10 AS accuracy_pct
FROM paired_cells
WHERE valid AND run_name = 'production'
GROUP BY 1, 2
