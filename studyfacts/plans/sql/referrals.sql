-- uses: screenings
-- The screenings of patients by the recruiting studies of their condition.
WITH topics AS (
    SELECT DISTINCT nct_id, enrollment,
        trim(translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' ') AS topic
    FROM (SELECT *, unnest(conditions) AS name FROM build_trials)
)
SELECT *
FROM screenings JOIN topics USING (nct_id)
WHERE recruiting AND topic <> ''
    AND topic = trim(translate(main_condition, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' ')
