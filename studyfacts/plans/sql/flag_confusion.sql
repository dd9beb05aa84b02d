-- uses: paired_cells
SELECT run_name, field,
    count(*) FILTER (labeled = 1 AND predicted = 1) AS true_pos,
    count(*) FILTER (labeled = 0 AND predicted = 1) AS false_pos,
    count(*) FILTER (labeled = 1 AND predicted = 0) AS false_neg,
    count(*) FILTER (labeled = 0 AND predicted = 0) AS true_neg,
    count(*) - count(labeled + predicted) AS unscored,
    true_pos / nullif(true_pos + false_pos, 0) AS precision,
    true_pos / nullif(true_pos + false_neg, 0) AS recall
FROM paired_cells
WHERE stands AND NOT is_number
GROUP BY run_name, field
