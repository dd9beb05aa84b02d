-- uses: screenings
SELECT patient_id, count(*) FILTER (fits) AS studies, count(*) FILTER (fits AND recruiting) AS recruiting_studies
FROM patients LEFT JOIN screenings USING (patient_id)
GROUP BY ALL
