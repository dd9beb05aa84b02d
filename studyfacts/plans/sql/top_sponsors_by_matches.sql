-- uses: match_studies
WITH sponsors AS (
    SELECT sponsor_class,
        trim(translate(lead_sponsor, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' ') AS sponsor,
        count(*) AS studies,
        count(min_bmi) AS matches,
        coalesce(sum(enrollment) FILTER (min_bmi IS NOT NULL), 0)::BIGINT AS matching_enrollment
    FROM build_trials LEFT JOIN match_studies USING (nct_id)
    GROUP BY 1, 2
)
SELECT sponsor_class, (row_number() OVER (PARTITION BY sponsor_class ORDER BY matches DESC, sponsor))::INT AS place,
    * EXCLUDE (sponsor_class)
FROM sponsors
WHERE sponsor <> '' AND matches > 0
QUALIFY place <= 10
