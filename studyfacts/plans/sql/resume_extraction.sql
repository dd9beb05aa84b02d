-- uses: extract_facts
SELECT nct_id, ceil(row_number() OVER (ORDER BY nct_id) / ceil(count(*) OVER () / 4))::INT AS round_no,
    * EXCLUDE (nct_id)
FROM extract_facts
