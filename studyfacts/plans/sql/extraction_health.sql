-- uses: production_facts, prompt_sizes
SELECT extraction_path, count(*) AS studies, count(*) FILTER (NOT valid) AS all_null_rows
FROM production_facts LEFT JOIN prompt_sizes USING (nct_id)
GROUP BY ALL
