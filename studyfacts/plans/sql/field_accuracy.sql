-- uses: refined_cells, fact_names
SELECT field, count(matches) AS pairs, count(*) FILTER (matches) AS correct,
    round(1000 * correct / nullif(pairs, 0)) / 10 AS accuracy_pct
FROM fact_names LEFT JOIN refined_cells USING (field)
GROUP BY field
