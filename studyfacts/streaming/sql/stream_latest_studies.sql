-- uses: documents, batch_records
SELECT nct_id, source_batch, coalesce(load_at, ingested_at) AS ingested_at,
    doc ->> '$.statusModule.overallStatus' AS overall_status,
    TRY_CAST(doc ->> '$.designModule.enrollmentInfo.count' AS BIGINT) AS enrollment,
    length(doc ->> '$.eligibilityModule.eligibilityCriteria') AS criteria_chars
FROM (FROM documents UNION ALL BY NAME FROM batch_records)
QUALIFY row_number() OVER (
    PARTITION BY nct_id ORDER BY source_batch DESC, load_at DESC NULLS LAST, file_name DESC, line_no DESC
) = 1
