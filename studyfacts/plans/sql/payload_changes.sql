-- uses: payload_versions
WITH RECURSIVE nodes AS (
    SELECT nct_id, version_no, '$' AS route, '' AS place, payload AS node FROM payload_versions WHERE payload IS NOT NULL
    UNION ALL
    SELECT nct_id, version_no,
        route || if(json_type(node) = 'ARRAY', '[]', '.' || child.key),
        place || if(json_type(node) = 'ARRAY', ' ' || child.key, ''),
        coalesce(child.value, 'null'::JSON)
    FROM nodes, json_each(node) AS child
    WHERE json_type(node) IN ('OBJECT', 'ARRAY')
), contents AS (
    SELECT nct_id, version_no, route AS path,
        list_sort(list(
            place || ' ' || if(json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), node::DOUBLE::VARCHAR, json(node)::VARCHAR)
        )) AS held
    FROM nodes
    WHERE len(json_keys(node)) = 0 AND json_array_length(node) = 0
    GROUP BY ALL
)
SELECT load_at, nct_id, path,
    CASE WHEN earlier.held IS NULL THEN 'added' WHEN later.held IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM contents AS later
FULL JOIN (SELECT * REPLACE (version_no + 1 AS version_no) FROM contents) AS earlier USING (nct_id, version_no, path)
JOIN payload_versions USING (nct_id, version_no)
WHERE version_no > 1 AND earlier.held IS DISTINCT FROM later.held
