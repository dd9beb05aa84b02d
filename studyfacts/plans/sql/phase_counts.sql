-- uses: build_trials
SELECT phase, count(*) AS listings FROM (SELECT unnest(phases) AS phase FROM build_trials) GROUP BY ALL
