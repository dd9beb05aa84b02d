-- uses: production_facts, texts, load_labels
SELECT
    (SELECT count(*) FROM studies_raw) AS studies,
    (SELECT count(*) FROM texts) AS with_criteria,
    (SELECT count(*) FROM production_facts) AS extracted,
    (SELECT count(*) FROM texts ANTI JOIN production_facts USING (nct_id)) AS pending,
    (SELECT count(*) FROM production_facts ANTI JOIN texts USING (nct_id)) AS orphan_facts,
    (SELECT count(*) FROM load_labels) AS label_rows,
    (
        SELECT count(*)
        FROM load_labels ANTI JOIN (FROM model_replies WHERE run_name = 'eval_refined') USING (nct_id)
    ) AS unpaired_labels
