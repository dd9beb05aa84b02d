-- uses: extracted_trials
WITH years AS (
    SELECT start_date_raw[:4]::INT AS start_year, count(*) AS studies, count(min_bmi) AS with_floor,
        median(min_bmi) AS median_floor, avg((min_bmi < 30)::INT) AS share_under_30
    FROM extracted_trials
    WHERE regexp_full_match(start_date_raw, '\d{4}-\d\d(-\d\d)?')
    GROUP BY 1
)
SELECT this.*, before.share_under_30 AS prior_share_under_30
FROM years AS this LEFT JOIN years AS before ON before.start_year = this.start_year - 1
