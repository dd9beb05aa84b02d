-- uses: texts
SELECT side,
    (row_number() OVER (
        PARTITION BY side ORDER BY if(side = 'longest', -criteria_chars, criteria_chars), nct_id
    ))::INT AS place,
    nct_id, criteria_chars, criteria_text
FROM (SELECT *, unnest(['longest', 'shortest']) AS side FROM texts)
QUALIFY place <= 3
