-- uses: texts
SELECT
    count(*) AS texts,
    min(criteria_chars) AS min_chars,
    round(avg(criteria_chars))::BIGINT AS avg_chars,
    quantile_cont(criteria_chars, 0.5) AS median_chars,
    quantile_cont(criteria_chars, 0.95) AS p95_chars,
    max(criteria_chars) AS max_chars,
    round(sum(criteria_chars) / 4)::BIGINT AS est_total_input_tokens
FROM texts
