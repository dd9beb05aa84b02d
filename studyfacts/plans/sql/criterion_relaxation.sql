-- uses: referrals
SELECT nct_id,
    count(*) FILTER (fits) AS eligible,
    count(*) FILTER (by_bmi IS NOT TRUE AND by_age AND by_sex AND by_history) AS gain_without_bmi,
    count(*) FILTER (by_bmi AND by_age IS NOT TRUE AND by_sex AND by_history) AS gain_without_age,
    count(*) FILTER (by_bmi AND by_age AND by_sex IS NOT TRUE AND by_history) AS gain_without_sex,
    count(*) FILTER (by_bmi AND by_age AND by_sex AND by_history IS NOT TRUE) AS gain_without_history
FROM eligibility_table LEFT JOIN referrals USING (nct_id)
WHERE fact_state = 'extracted' AND overall_status = 'RECRUITING'
GROUP BY ALL
