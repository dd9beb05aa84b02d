-- uses: prompt_sizes
SELECT *, (sum(est_tokens) OVER (ORDER BY nct_id) - est_tokens)::BIGINT AS tokens_before,
    1 + tokens_before // 5000 AS run_no
FROM (SELECT nct_id, extraction_path, 120 + (chars + 3) // 4 AS est_tokens FROM prompt_sizes WHERE pending)
