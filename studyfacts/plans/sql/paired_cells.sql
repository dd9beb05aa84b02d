-- uses: label_cells, answer_cells
-- Every label cell beside the same cell of every call for its study.
SELECT *,
    labeled IS NOT DISTINCT FROM predicted AS equal,
    equal OR coalesce(abs(labeled - predicted) < 0.01, false) AS matches
FROM label_cells JOIN answer_cells USING (nct_id, field)
