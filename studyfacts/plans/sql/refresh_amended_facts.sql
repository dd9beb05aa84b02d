-- uses: extract_facts, loaded_facts
SELECT later.* EXCLUDE (criteria_text, extraction_path),
    list_sort([
        name FOR name IN json_keys(to_json(earlier))
        IF name <> 'extraction_path' AND (to_json(earlier) ->> name) IS DISTINCT FROM (to_json(later) ->> name)
    ]) AS changed_fields
FROM loaded_facts AS later JOIN extract_facts AS earlier USING (nct_id) JOIN texts USING (nct_id)
WHERE later.criteria_text <> texts.criteria_text
