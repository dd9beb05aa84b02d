-- uses: documents, batch_records, sound_loads
SELECT nct_id, source_batch, coalesce(load_at, ingested_at) AS ingested_at, doc
FROM (FROM documents UNION ALL BY NAME FROM batch_records SEMI JOIN sound_loads USING (load_at))
QUALIFY row_number() OVER (
    PARTITION BY nct_id ORDER BY load_at DESC NULLS LAST, source_batch DESC, file_name DESC, line_no DESC
) = 1
