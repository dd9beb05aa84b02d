-- uses: build_trials, production_facts
WITH ages AS (
    SELECT DISTINCT age, split_part(age, ' ', 1)::DOUBLE * days / 365.25 AS years
    FROM (SELECT unnest([min_age_raw, max_age_raw]) AS age FROM build_trials)
    JOIN (VALUES ('year', 365.25), ('month', 365.25 / 12), ('week', 7), ('day', 1), ('hour', 1 / 24)) AS units(unit, days)
        ON regexp_full_match(translate(age, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '\d+ ' || unit || 's?')
)
SELECT nct_id, overall_status, sex, healthy_volunteers,
    (SELECT years FROM ages WHERE age = min_age_raw) AS min_age_years,
    (SELECT years FROM ages WHERE age = max_age_raw) AS max_age_years,
    CASE
        WHEN valid THEN 'extracted'
        WHEN NOT valid THEN 'failed'
        WHEN criteria_text IS NOT NULL THEN 'pending'
        ELSE 'no_criteria'
    END AS fact_state,
    production_facts.* EXCLUDE (nct_id, valid)
FROM build_trials LEFT JOIN production_facts USING (nct_id)
