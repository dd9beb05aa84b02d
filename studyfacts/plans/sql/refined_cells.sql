-- uses: paired_cells
SELECT * FROM paired_cells WHERE stands AND run_name = 'eval_refined'
