-- Each raw row with its document, which is null unless the payload is JSON.
SELECT nct_id, source_batch, ingested_at, TRY_CAST(payload AS JSON) -> '$.protocolSection' AS doc
FROM studies_raw
