-- uses: build_trials
SELECT nct_id, criteria_text, length(criteria_text) AS criteria_chars,
    translate(criteria_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
FROM build_trials
WHERE criteria_text IS NOT NULL
