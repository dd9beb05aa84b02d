-- uses: page_elements
WITH counted AS (
    SELECT *, sum(is_new::INT) OVER (PARTITION BY source_batch ORDER BY page_no, place) - is_new::INT AS before
    FROM page_elements
), fetches AS (
    SELECT DISTINCT source_batch, unnest([20, 2000]) AS cap FROM api_pages
)
SELECT fetches.source_batch, cap,
    count(*) FILTER (is_new) AS written,
    count(*) FILTER (NOT is_new) AS skipped,
    arg_max(nct_id, before) FILTER (is_new) AS last_nct_id
FROM fetches LEFT JOIN counted ON counted.source_batch = fetches.source_batch AND before < cap
GROUP BY ALL
