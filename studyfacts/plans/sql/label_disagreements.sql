-- uses: refined_cells
SELECT sheet_name, row_no, field, nct_id,
    if(is_number, regexp_replace(labeled::VARCHAR, '\.0$', ''), (labeled = 1)::VARCHAR) AS labeled,
    if(is_number, regexp_replace(predicted::VARCHAR, '\.0$', ''), (predicted = 1)::VARCHAR) AS predicted
FROM refined_cells
WHERE NOT equal
