-- uses: page_elements
WITH pages AS (
    SELECT DISTINCT source_batch, page_no, TRY_CAST(body AS JSON) AS page,
        CASE
            WHEN http_status <> 200 THEN 'http_error'
            WHEN NOT coalesce(json_valid(body), false) THEN 'not_json'
            WHEN coalesce(json_array_length(page, '$.studies'), 0) = 0 THEN 'no_studies'
        END AS fault
    FROM api_pages
), judged AS (
    SELECT *, if(
        page_no > min(page_no) FILTER (fault IS NOT NULL OR coalesce(page ->> '$.nextPageToken', '') = '')
            OVER (PARTITION BY source_batch),
        'after_stop', fault
    ) AS outcome
    FROM pages
)
SELECT source_batch, page_no, (place + 1)::INTEGER AS position, nct_id,
    CASE
        WHEN json_type(page, '$.studies[' || place || ']') <> 'OBJECT' THEN 'not_object'
        WHEN nct_id IS NULL THEN 'keyless'
        WHEN NOT is_new THEN 'repeated'
        WHEN source_batch < max(source_batch) OVER (PARTITION BY nct_id) THEN 'superseded'
        WHEN nct_id IN (SELECT nct_id FROM studies_raw) THEN 'updated'
        ELSE 'inserted'
    END AS outcome
FROM page_elements JOIN pages USING (source_batch, page_no)
UNION ALL
SELECT source_batch, page_no, 0, NULL, outcome FROM judged WHERE outcome IS NOT NULL
