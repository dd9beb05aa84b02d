-- uses: batch_records, sound_loads
WITH lines AS (
    SELECT DISTINCT *, file_name GLOB 'studies_*.ndjson' AS in_batch, TRY_CAST(line AS JSON) AS value,
        if(in_batch AND json_type(value, '$.nct_id') = 'VARCHAR', nullif(value ->> '$.nct_id', ''), NULL) AS nct_id,
        if(json_type(value, '$.source_batch') = 'VARCHAR', nullif(value ->> '$.source_batch', ''), NULL) AS batch,
        regexp_replace(line, '(?s)"([^"\\]|\\.)*"?', '_', 'g') AS bare
    FROM batch_lines
), winners AS (
    SELECT * FROM batch_records SEMI JOIN sound_loads USING (load_at)
    QUALIFY row_number() OVER (PARTITION BY load_at, nct_id ORDER BY source_batch DESC, file_name DESC, line_no DESC) = 1
), fates AS (
    SELECT load_at, file_name, line_no,
        nct_id IN (SELECT nct_id FROM studies_raw) OR load_at > min(load_at) OVER (PARTITION BY nct_id) AS known
    FROM winners
)
SELECT load_at, file_name, line_no, nct_id,
    CASE
        WHEN NOT in_batch THEN 'other_file'
        WHEN regexp_matches(line, '[^\s\pZ]') IS NOT TRUE THEN 'blank'
        WHEN value IS NULL AND len(regexp_extract_all(bare, '[\[{]')) > len(regexp_extract_all(bare, '[\]}]'))
            THEN 'cut_off'
        WHEN value IS NULL AND regexp_matches(bare, '\}\s*\{') THEN 'glued'
        WHEN value IS NULL THEN 'not_json'
        WHEN nct_id IS NULL THEN 'keyless'
        WHEN batch IS NULL THEN 'no_batch'
        WHEN sound_loads.landed IS NULL THEN 'aborted'
        WHEN known IS NULL THEN 'superseded'
        WHEN known THEN 'updated'
        ELSE 'inserted'
    END AS outcome,
    outcome IN ('cut_off', 'glued', 'not_json') AS aborts_load
FROM lines LEFT JOIN fates USING (load_at, file_name, line_no) LEFT JOIN sound_loads USING (load_at)
