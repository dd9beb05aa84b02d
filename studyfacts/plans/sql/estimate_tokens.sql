-- uses: prompt_sizes
SELECT scope,
    count(nct_id) AS studies,
    round(coalesce(sum(chars), 0) / 4)::BIGINT AS est_input_tokens,
    120 * studies AS est_output_tokens,
    round(coalesce(sum(sections), 0) / 4000) / 1000 AS est_input_millions
FROM (VALUES ('all'), ('pending')) AS scopes(scope) LEFT JOIN prompt_sizes ON scope = 'all' OR pending
GROUP BY scope
