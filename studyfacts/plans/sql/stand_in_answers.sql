-- uses: documents, batch_records, page_elements
-- The prompt block of every text in any input table, and what the stand-in client answers to it.
WITH every_text AS (
    SELECT DISTINCT doc ->> '$.eligibilityModule.eligibilityCriteria' AS criteria_text,
        translate(criteria_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded,
        strpos(folded, 'inclusion criteria') AS opens,
        strpos(folded, 'exclusion criteria') AS bars
    FROM (SELECT doc FROM documents UNION ALL SELECT doc FROM batch_records UNION ALL SELECT doc FROM page_elements)
    WHERE criteria_text IS NOT NULL
), blocks AS (
    SELECT criteria_text,
        if(opens BETWEEN 1 AND bars, 'SPLIT_SECTIONS', 'FULL_TEXT_FALLBACK') AS extraction_path,
        CASE extraction_path
            WHEN 'SPLIT_SECTIONS' THEN e'INCLUSION SECTION:\n' || trim(criteria_text[opens:bars - 1], ' ')
                || e'\n\nEXCLUSION SECTION:\n' || trim(criteria_text[bars:], ' ')
            ELSE e'FULL ELIGIBILITY CRITERIA (structure is irregular; identify inclusion vs exclusion yourself):\n'
                || criteria_text
        END AS criteria_block,
        translate(criteria_block, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS block,
        if(contains(block, 'see protocol appendix'), NULL, block) AS read
    FROM every_text
)
SELECT criteria_text, criteria_block,
    TRY_CAST(regexp_extract(read, 'bmi >= (\d+(\.\d+)?)', 1) AS DOUBLE) AS min_bmi,
    TRY_CAST(regexp_extract(read, 'bmi <= (\d+(\.\d+)?)', 1) AS DOUBLE) AS max_bmi,
    TRY_CAST(regexp_extract(read, 'hba1c >= (\d+(\.\d+)?)', 1) AS DOUBLE) AS hba1c_threshold,
    contains(read, 'diagnosed type 2 diabetes') AS requires_diabetes,
    contains(read, 'insulin-dependent diabetes') AS excludes_diabetes,
    contains(read, 'bariatric') AS excludes_prior_bariatric_surgery,
    contains(read, 'pregnan') AS excludes_pregnancy,
    extraction_path
FROM blocks
