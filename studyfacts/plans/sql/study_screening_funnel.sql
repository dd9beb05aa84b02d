-- uses: screenings
SELECT nct_id,
    count(*) FILTER (by_bmi) AS after_bmi,
    count(*) FILTER (by_bmi AND by_age) AS after_age,
    count(*) FILTER (by_bmi AND by_age AND by_sex) AS after_sex,
    count(*) FILTER (fits) AS eligible
FROM eligibility_table LEFT JOIN screenings USING (nct_id)
WHERE fact_state = 'extracted' AND overall_status = 'RECRUITING'
GROUP BY ALL
