-- uses: referrals
SELECT patient_id,
    (row_number() OVER (PARTITION BY patient_id ORDER BY enrollment DESC NULLS LAST, nct_id))::INT AS place,
    nct_id, enrollment
FROM referrals
WHERE fits
