WITH placed AS (
    SELECT *,
        row_number() OVER in_run - row_number() OVER (PARTITION BY run_name, has_failed ORDER BY called_at, call_id)
            AS streak,
        min(called_at) FILTER (NOT has_failed) OVER (in_run ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
            AS recovered_at,
        row_number() OVER (PARTITION BY run_name, nct_id ORDER BY called_at, call_id) = 1 AS is_first,
        count(*) OVER (PARTITION BY run_name) AS made,
        count(*) FILTER (has_failed) OVER (PARTITION BY run_name) AS failed
    FROM (SELECT DISTINCT run_name, nct_id, called_at, call_id, reply IS NULL AS has_failed FROM model_replies)
    WINDOW in_run AS (PARTITION BY run_name ORDER BY called_at, call_id)
), streaks AS (
    SELECT run_name, min(called_at) AS first_call, max(called_at) AS last_call, recovered_at, count(*) AS calls,
        count(*) FILTER (is_first) AS lost_studies, made, (failed - calls + 1) / (made - calls + 2) AS rate
    FROM placed WHERE has_failed
    GROUP BY run_name, streak, recovered_at, made, failed
)
SELECT * EXCLUDE (made, rate), pow(rate, calls) * (1 + (made - calls) * (1 - rate)) AS by_chance,
    by_chance < 0.01 AS is_outage
FROM streaks
