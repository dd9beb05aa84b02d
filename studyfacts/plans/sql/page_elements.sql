-- Every element of the pages that a fetch reads, and whether it is the first with its key.
WITH pages AS (
    SELECT DISTINCT source_batch, page_no, if(http_status = 200, TRY_CAST(body AS JSON), NULL) AS page
    FROM api_pages
), judged AS (
    SELECT *,
        coalesce(json_array_length(page, '$.studies'), 0) = 0 AS bad,
        coalesce(page ->> '$.nextPageToken', '') = '' AS final
    FROM pages
), elements AS (
    SELECT source_batch, page_no,
        unnest(range(json_array_length(page, '$.studies')::BIGINT)) AS place,
        unnest(json_extract(page, '$.studies[*]')) -> '$.protocolSection' AS doc
    FROM judged AS this
    WHERE NOT bad AND NOT EXISTS (
        FROM judged AS earlier
        WHERE earlier.source_batch = this.source_batch AND earlier.page_no < this.page_no
            AND (earlier.bad OR earlier.final)
    )
), keyed AS (
    SELECT *,
        CASE WHEN json_type(doc, '$.identificationModule.nctId') = 'VARCHAR'
            THEN nullif(doc ->> '$.identificationModule.nctId', '') END AS nct_id
    FROM elements
)
SELECT *,
    nct_id IS NOT NULL
        AND row_number() OVER (PARTITION BY source_batch, nct_id ORDER BY page_no, place) = 1 AS is_new
FROM keyed
