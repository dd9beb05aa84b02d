-- uses: split_criteria_strict
WITH lines AS (
    SELECT nct_id, trim(unnest(split(exclusion_text, chr(10))[2:]), e' \t\r') AS line FROM split_criteria_strict
), clauses AS (
    SELECT nct_id, regexp_replace(line, '^(\*|-|•|[0-9]+\.) +', '') AS rest,
        translate(rest, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS clause
    FROM lines
)
SELECT (row_number() OVER (ORDER BY studies DESC, clause))::INT AS place, clause, studies
FROM (SELECT clause, count(DISTINCT nct_id) AS studies FROM clauses WHERE clause <> '' GROUP BY ALL)
QUALIFY place <= 100
