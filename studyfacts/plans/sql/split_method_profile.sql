-- uses: split_criteria_lenient
SELECT split_method,
    count(*) AS studies,
    round(10000 * studies / (SELECT count(*) FROM texts)) / 100 AS pct,
    round(avg(length(inclusion_text)))::BIGINT AS avg_incl_chars,
    round(avg(length(exclusion_text)))::BIGINT AS avg_excl_chars
FROM split_criteria_lenient
GROUP BY split_method
