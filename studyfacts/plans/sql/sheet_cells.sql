-- One row per fact cell of the sheets, with the number that it reads as; a flag is 0 or 1.
SELECT sheet_name, row_no, labeler, nct_id, field, cell,
    regexp_replace(coalesce(cell, ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS bare,
    regexp_matches(field, 'bmi|hba1c') AS is_number,
    CASE
        WHEN NOT is_number THEN list_position(['false', 'true'], lower(bare)) - 1
        WHEN regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN bare::DOUBLE
    END AS labeled,
    CASE WHEN labeled IS NOT NULL THEN NULL WHEN NOT is_number THEN 'warning' WHEN bare <> '' THEN 'error' END
        AS severity
FROM hand_labels
UNPIVOT INCLUDE NULLS (cell FOR field IN (COLUMNS('bmi|hba1c|requires|excludes')))
