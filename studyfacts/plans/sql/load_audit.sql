-- uses: batch_records
SELECT *, total_rows > distinct_studies AS has_duplicates
FROM (
    SELECT 'studies_raw' AS source, count(*) AS total_rows, count(DISTINCT nct_id) AS distinct_studies,
        count(DISTINCT source_batch) AS batches, min(ingested_at) AS first_load, max(ingested_at) AS last_load
    FROM studies_raw
    UNION ALL
    SELECT 'batch_lines', count(*), count(DISTINCT nct_id), count(DISTINCT source_batch), min(load_at), max(load_at)
    FROM batch_records
)
