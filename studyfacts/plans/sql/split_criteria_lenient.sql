-- uses: texts
WITH located AS (
    SELECT *,
        nullif(strpos(folded, 'inclusion criteria'), 0) AS opens,
        nullif(strpos(folded, 'exclusion criteria'), 0) AS bars
    FROM texts
)
SELECT nct_id, criteria_text, criteria_chars,
    trim(criteria_text[opens:if(opens < bars, bars - 1, criteria_chars)], ' ') AS inclusion_text,
    trim(criteria_text[bars:], ' ') AS exclusion_text,
    CASE
        WHEN opens < bars THEN 'BOTH_HEADERS'
        WHEN opens > bars THEN 'EXCLUSION_FIRST'
        WHEN opens IS NOT NULL THEN 'INCLUSION_ONLY'
        WHEN bars IS NOT NULL THEN 'EXCLUSION_ONLY'
        ELSE 'NO_HEADERS'
    END AS split_method
FROM located
