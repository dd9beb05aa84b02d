-- The lines of files named like a batch, each with its JSON value if it has one.
SELECT *,
    coalesce(regexp_matches(line, '[^\s\pZ]'), false) AS filled,
    TRY_CAST(line AS JSON) AS value
FROM batch_lines
WHERE file_name GLOB 'studies_*.ndjson'
