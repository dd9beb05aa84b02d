-- uses: answer_cells, texts
SELECT nct_id, field, predicted AS value, contains(folded, 'mmol/mol') AS mentions_mmol
FROM answer_cells JOIN texts USING (nct_id)
WHERE stands AND run_name = 'production' AND regexp_matches(field, 'bmi|hba1c')
    AND NOT list_contains(regexp_extract_all(criteria_text, '\d+(\.\d+)?')::DOUBLE[], predicted)
