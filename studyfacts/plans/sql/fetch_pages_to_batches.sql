-- uses: page_elements
SELECT source_batch, nct_id,
    doc ->> '$.statusModule.overallStatus' AS overall_status,
    TRY_CAST(doc ->> '$.designModule.enrollmentInfo.count' AS BIGINT) AS enrollment,
    length(doc ->> '$.eligibilityModule.eligibilityCriteria') AS criteria_chars
FROM page_elements
WHERE is_new
