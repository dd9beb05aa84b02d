-- uses: split_criteria_strict
SELECT split_method, needs_llm_split,
    count(*) AS studies,
    round(10000 * studies / (SELECT count(*) FROM texts)) / 100 AS pct,
    0::BIGINT AS split_but_flagged,
    0::BIGINT AS unsplit_but_unflagged
FROM split_criteria_strict
GROUP BY split_method, needs_llm_split
