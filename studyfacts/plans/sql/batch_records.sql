-- uses: batch_file_lines
SELECT file_name, line_no, load_at,
    value ->> '$.nct_id' AS nct_id,
    value ->> '$.source_batch' AS source_batch,
    value -> '$.payload.protocolSection' AS doc
FROM batch_file_lines
WHERE json_type(value, '$.nct_id') = 'VARCHAR' AND nct_id <> ''
    AND json_type(value, '$.source_batch') = 'VARCHAR' AND source_batch <> ''
