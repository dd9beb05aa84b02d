-- uses: documents
SELECT module_name, count(*) AS studies, round(1000 * studies / (SELECT count(*) FROM studies_raw)) / 10 AS pct
FROM (SELECT DISTINCT nct_id, unnest(json_keys(doc)) AS module_name FROM documents)
GROUP BY module_name
