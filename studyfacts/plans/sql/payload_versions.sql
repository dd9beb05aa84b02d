-- uses: batch_file_lines, batch_records, sound_loads
-- Each payload that a study of the sound loads goes through, numbered from its stored or first one.
WITH arrivals AS (
    SELECT nct_id, load_at, nullif(value -> '$.payload', 'null')::JSON AS payload
    FROM batch_records
    JOIN batch_file_lines USING (file_name, line_no, load_at)
    SEMI JOIN sound_loads USING (load_at)
    QUALIFY row_number() OVER (PARTITION BY nct_id, load_at ORDER BY source_batch DESC, file_name DESC, line_no DESC) = 1
), stored AS (
    SELECT nct_id, TRY_CAST(payload AS JSON) AS payload FROM studies_raw WHERE nct_id IN (SELECT nct_id FROM arrivals)
)
SELECT *, row_number() OVER (PARTITION BY nct_id ORDER BY load_at NULLS FIRST) AS version_no
FROM (FROM arrivals UNION ALL BY NAME FROM stored)
