-- uses: judged_calls, texts
WITH points AS (
    SELECT run_name, criteria_chars AS x, prompt_tokens AS y
    FROM judged_calls JOIN texts USING (nct_id)
    WHERE prompt_tokens IS NOT NULL
), fits AS (
    SELECT run_name, regr_intercept(y, x) AS base_tokens, regr_slope(y, x) AS tokens_per_char
    FROM points
    GROUP BY ALL
    HAVING min(x) < max(x)
)
SELECT run_name, count(*) AS points, base_tokens, tokens_per_char,
    sqrt(avg((y - base_tokens - tokens_per_char * x) ** 2)) AS rmse,
    sqrt(avg((y - x / 4) ** 2)) AS rule_rmse
FROM points LEFT JOIN fits USING (run_name)
GROUP BY run_name, base_tokens, tokens_per_char
