-- uses: documents
WITH paths(field, path) AS (VALUES
    ('title', 'identificationModule.briefTitle'),
    ('official_title', 'identificationModule.officialTitle'),
    ('lead_sponsor', 'sponsorCollaboratorsModule.leadSponsor.name'),
    ('sponsor_class', 'sponsorCollaboratorsModule.leadSponsor.class'),
    ('study_type', 'designModule.studyType'),
    ('phases', 'designModule.phases'),
    ('enrollment', 'designModule.enrollmentInfo.count'),
    ('overall_status', 'statusModule.overallStatus'),
    ('start_date_raw', 'statusModule.startDateStruct.date'),
    ('conditions', 'conditionsModule.conditions'),
    ('interventions', 'armsInterventionsModule.interventions'),
    ('min_age_raw', 'eligibilityModule.minimumAge'),
    ('max_age_raw', 'eligibilityModule.maximumAge'),
    ('sex', 'eligibilityModule.sex'),
    ('healthy_volunteers', 'eligibilityModule.healthyVolunteers'),
    ('criteria_text', 'eligibilityModule.eligibilityCriteria')
)
SELECT field, count(nct_id) AS total, count(found) AS present, count(*) FILTER (found = 'NULL') AS json_null,
    total - present AS missing
FROM (SELECT field, nct_id, json_type(doc, '$.' || path) AS found FROM paths LEFT JOIN documents ON true)
GROUP BY field
