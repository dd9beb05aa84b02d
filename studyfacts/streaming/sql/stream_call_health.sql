-- uses: judged_calls
SELECT run_name, called_at::DATE AS call_date,
    count(*) AS calls,
    count(*) FILTER (reason = 'no_reply') AS failed,
    count(*) FILTER (reason <> 'no_reply') AS invalid,
    count(*) FILTER (logged_at - called_at > INTERVAL 1 HOUR) AS late,
    10 * (failed + invalid) > calls AS alert
FROM judged_calls
GROUP BY 1, 2
