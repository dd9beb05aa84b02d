WITH RECURSIVE pages AS (
    SELECT DISTINCT source_batch, page_no, page_token, TRY_CAST(body AS JSON) AS page,
        http_status = 200 AND json_type(page) = 'OBJECT' AS good
    FROM api_pages
), chain AS (
    SELECT source_batch, page_no, page FROM pages WHERE page_no = 1 AND good
    UNION ALL
    SELECT pages.source_batch, pages.page_no, pages.page
    FROM chain JOIN pages ON pages.source_batch = chain.source_batch AND pages.page_no = chain.page_no + 1
    WHERE good AND page_token = nullif(chain.page ->> '$.nextPageToken', '')
), chains AS (
    SELECT source_batch,
        count(*) AS links,
        sum(coalesce(json_array_length(page, '$.studies'), 0))::BIGINT AS studies,
        max(TRY_CAST(page ->> '$.totalCount' AS BIGINT))
            FILTER (page_no = 1 AND json_type(page, '$.totalCount') LIKE '%BIGINT') AS announced,
        arg_max(coalesce(page ->> '$.nextPageToken', '') = '', page_no) AS ended
    FROM chain
    GROUP BY ALL
)
SELECT source_batch, pages, coalesce(links, 0) AS chain_pages, coalesce(studies, 0) AS chain_studies, announced,
    coalesce(ended AND studies >= coalesce(announced, 0), false) AS complete
FROM (SELECT source_batch, count(*) AS pages FROM pages GROUP BY ALL) LEFT JOIN chains USING (source_batch)
