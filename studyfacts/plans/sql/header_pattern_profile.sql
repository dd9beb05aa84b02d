-- uses: texts
SELECT
    count(*) AS texts,
    count(*) FILTER (folded LIKE '%inclusion criteria%') AS has_inclusion_header,
    count(*) FILTER (folded LIKE '%exclusion criteria%') AS has_exclusion_header,
    count(*) FILTER (folded LIKE '%inclusion criteria%' AND folded LIKE '%exclusion criteria%') AS has_both,
    count(*) FILTER (NOT regexp_matches(folded, '(in|ex)clusion')) AS has_neither,
    count(*) FILTER (contains(folded, '*')) AS uses_asterisk_bullets,
    count(*) FILTER (contains(folded, '-')) AS uses_dash_bullets
FROM texts
