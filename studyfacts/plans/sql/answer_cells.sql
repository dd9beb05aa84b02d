-- uses: flatten_replies
-- One row per call and fact; a flag is 0 or 1. A call stands if it is the earliest of its run and study.
SELECT *, call_id IN (SELECT call_id FROM flatten_replies) AS stands
FROM (SELECT run_name, nct_id, call_id, called_at, valid, COLUMNS('bmi|hba1c|requires|excludes')::DOUBLE FROM typed_calls)
UNPIVOT INCLUDE NULLS (predicted FOR field IN (COLUMNS('bmi|hba1c|requires|excludes')))
