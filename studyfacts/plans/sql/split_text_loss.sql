-- uses: split_criteria_strict
SELECT
    count(*) AS clean_rows,
    count(*) FILTER (5 * kept < 4 * criteria_chars) AS rows_losing_over_20pct,
    coalesce(sum(criteria_chars - kept), 0)::BIGINT AS lost_chars
FROM (SELECT *, length(inclusion_text || exclusion_text) AS kept FROM split_criteria_strict)
WHERE NOT needs_llm_split
