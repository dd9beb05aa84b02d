-- uses: build_trials
SELECT study_type, count(*) AS studies FROM build_trials GROUP BY ALL
