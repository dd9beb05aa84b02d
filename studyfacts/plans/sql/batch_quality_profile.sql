-- uses: build_trials, split_criteria_strict
WITH debuts AS (
    SELECT name, min(source_batch) AS batch
    FROM (SELECT source_batch, unnest(json_keys(doc)) AS name FROM documents)
    GROUP BY ALL
)
SELECT source_batch,
    count(*) AS studies,
    count(*) FILTER (build_trials.criteria_text IS NULL) AS no_criteria,
    count(*) FILTER (needs_llm_split) AS irregular,
    count(*) FILTER (coalesce(len(phases), 0) = 0) AS no_phase,
    coalesce((SELECT list(name ORDER BY name) FROM debuts WHERE batch = source_batch), []) AS new_modules
FROM build_trials LEFT JOIN split_criteria_strict USING (nct_id)
GROUP BY source_batch
