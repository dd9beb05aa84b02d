-- uses: production_facts, label_cells, fact_names
WITH flags AS (
    UNPIVOT (SELECT nct_id, COLUMNS('^(requires|excludes)_') FROM production_facts WHERE valid)
    ON COLUMNS(* EXCLUDE (nct_id)) INTO NAME field VALUE is_extracted
), truths AS (
    SELECT nct_id, field, first(labeled ORDER BY sheet_name, row_no) AS truth
    FROM label_cells WHERE labeled IS NOT NULL GROUP BY ALL
), strata AS (
    SELECT field, is_extracted, count(*) AS size, count(truth) AS n, avg(truth) AS p
    FROM flags LEFT JOIN truths USING (nct_id, field) GROUP BY ALL
), sums AS (
    SELECT field, sum(size) AS studies, sum(size) FILTER (is_extracted) AS extracted, sum(n) AS labeled,
        min(n) < 2 AS is_unknown, sum(size * p) AS total,
        1.96 * sqrt(sum(size * (size - n) * p * (1 - p) / (n - 1)) FILTER (n > 1)) AS margin
    FROM strata GROUP BY field
)
SELECT field, coalesce(studies, 0)::BIGINT AS studies, coalesce(extracted, 0)::BIGINT AS extracted,
    coalesce(labeled, 0)::BIGINT AS labeled, if(is_unknown, NULL, coalesce(total, 0)) AS estimated,
    estimated - coalesce(margin, 0) AS low, estimated + coalesce(margin, 0) AS high
FROM fact_names LEFT JOIN sums USING (field)
WHERE regexp_matches(field, '^(requires|excludes)_')
