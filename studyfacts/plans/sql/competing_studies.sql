-- uses: eligibility_table
WITH seeking AS (
    SELECT DISTINCT * EXCLUDE (name),
        trim(translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' ') AS condition
    FROM eligibility_table JOIN (SELECT nct_id, enrollment, unnest(conditions) AS name FROM build_trials) USING (nct_id)
    WHERE fact_state = 'extracted' AND overall_status = 'RECRUITING'
), pairs AS (
    SELECT a.nct_id, condition, b.enrollment, a.nct_id <> b.nct_id AS is_peer,
        is_peer
        AND (greatest(a.min_bmi, b.min_bmi) > least(a.max_bmi, b.max_bmi)) IS NOT TRUE
        AND (greatest(a.min_age_years, b.min_age_years) > least(a.max_age_years, b.max_age_years)) IS NOT TRUE
        AND (nullif(a.sex, 'ALL') <> nullif(b.sex, 'ALL')) IS NOT TRUE
        AND NOT ((a.requires_diabetes OR b.requires_diabetes) AND (a.excludes_diabetes OR b.excludes_diabetes)) AS is_rival
    FROM seeking AS a JOIN seeking AS b USING (condition)
    WHERE condition <> ''
)
SELECT nct_id, condition, count(*) FILTER (is_peer) AS peers, count(*) FILTER (is_rival) AS rivals,
    coalesce(sum(enrollment) FILTER (is_rival), 0)::BIGINT AS rival_enrollment
FROM pairs
GROUP BY ALL
