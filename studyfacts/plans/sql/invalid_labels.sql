-- uses: sheet_cells
SELECT sheet_name, row_no, field, nct_id, cell, severity FROM sheet_cells WHERE severity IS NOT NULL
