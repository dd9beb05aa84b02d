-- uses: judged_calls, texts
WITH calls AS (
    SELECT *, sum(valid::INT) OVER (PARTITION BY run_name, nct_id ORDER BY called_at, call_id) > valid::INT AS needless
    FROM judged_calls LEFT JOIN texts USING (nct_id)
)
SELECT run_name,
    count(*) AS calls,
    coalesce(sum(prompt_tokens), 0)::BIGINT AS prompt_tokens,
    coalesce(sum(completion_tokens), 0)::BIGINT AS completion_tokens,
    round(coalesce(sum(criteria_chars) FILTER (prompt_tokens IS NOT NULL), 0) / 4)::BIGINT AS est_prompt_tokens,
    count(*) FILTER (needless) AS needless_calls,
    sum(if(needless, coalesce(prompt_tokens, 0) + coalesce(completion_tokens, 0), 0))::BIGINT AS needless_tokens
FROM calls
GROUP BY run_name
