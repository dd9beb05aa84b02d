-- uses: build_trials, production_facts
SELECT * FROM build_trials JOIN production_facts USING (nct_id) WHERE valid
