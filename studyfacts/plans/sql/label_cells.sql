-- uses: sheet_cells
SELECT sheet_name, row_no, labeler, nullif(nct_id, '') AS nct_id, field, is_number, labeled
FROM sheet_cells
WHERE sheet_name NOT IN (SELECT sheet_name FROM sheet_cells WHERE severity = 'error')
