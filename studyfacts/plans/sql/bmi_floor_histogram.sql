-- uses: production_facts
SELECT min_bmi, count(min_bmi) AS studies FROM production_facts GROUP BY ALL HAVING studies > 0
