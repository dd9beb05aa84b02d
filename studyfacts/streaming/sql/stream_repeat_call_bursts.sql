-- uses: judged_calls
WITH gaps AS (
    SELECT *, called_at - lag(called_at) OVER (PARTITION BY run_name, nct_id ORDER BY called_at) AS gap
    FROM judged_calls
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 60 MINUTE) OVER (PARTITION BY run_name, nct_id ORDER BY called_at) AS burst
    FROM gaps
)
SELECT run_name, nct_id, min(called_at) AS first_call, max(called_at) AS last_call, count(*) AS calls,
    count(*) FILTER (reason = 'no_reply') AS failed
FROM numbered
GROUP BY run_name, nct_id, burst
HAVING calls >= 2
