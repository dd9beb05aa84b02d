-- uses: candidates
SELECT patient_id, asked_at, count(nct_id) AS candidates, arg_min(nct_id, place) AS best_nct_id
FROM patients LEFT JOIN candidates USING (patient_id)
GROUP BY ALL
