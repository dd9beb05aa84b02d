-- uses: label_cells, fact_names
WITH compared AS (
    SELECT field, one.labeled IS NOT DISTINCT FROM other.labeled
        OR coalesce(abs(one.labeled - other.labeled) < 0.01, false) AS agree
    FROM label_cells AS one JOIN label_cells AS other USING (nct_id, field, is_number)
    WHERE one.labeler < other.labeler AND (is_number OR one.labeled + other.labeled IS NOT NULL)
)
SELECT field, count(agree) AS pairs, count(*) FILTER (agree) AS agreed,
    round(1000 * agreed / nullif(pairs, 0)) / 10 AS agreement_pct
FROM fact_names LEFT JOIN compared USING (field)
GROUP BY field
