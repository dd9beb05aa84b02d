-- uses: documents, batch_records
WITH observations AS (
    SELECT nct_id, source_batch,
        doc ->> '$.statusModule.overallStatus' AS overall_status,
        TRY_CAST(doc ->> '$.designModule.enrollmentInfo.count' AS BIGINT) AS enrollment,
        doc ->> '$.eligibilityModule.eligibilityCriteria' AS text
    FROM (FROM documents UNION ALL BY NAME FROM batch_records)
    QUALIFY row_number() OVER (
        PARTITION BY nct_id, source_batch ORDER BY load_at DESC NULLS LAST, file_name DESC, line_no DESC
    ) = 1
), starts AS (
    SELECT *, row_number() OVER batches > 1 AND text IS DISTINCT FROM lag(text) OVER batches AS criteria_changed
    FROM observations
    WINDOW batches AS (PARTITION BY nct_id ORDER BY source_batch)
    QUALIFY row_number() OVER batches = 1 OR criteria_changed
        OR overall_status IS DISTINCT FROM lag(overall_status) OVER batches
        OR enrollment IS DISTINCT FROM lag(enrollment) OVER batches
)
SELECT nct_id, (row_number() OVER batches)::INT AS version_no, source_batch AS from_batch,
    lead(source_batch) OVER batches AS to_batch, overall_status, enrollment, criteria_changed
FROM starts
WINDOW batches AS (PARTITION BY nct_id ORDER BY source_batch)
