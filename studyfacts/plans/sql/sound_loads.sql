-- uses: batch_file_lines
SELECT load_at, count(DISTINCT (file_name, line_no)) FILTER (filled) AS landed
FROM batch_file_lines
GROUP BY ALL
HAVING NOT bool_or(filled AND value IS NULL)
