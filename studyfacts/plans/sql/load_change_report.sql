-- uses: payload_versions, payload_changes
WITH modelled AS (
    SELECT '$.protocolSection.' || unnest([
        'identificationModule.briefTitle', 'identificationModule.officialTitle',
        'sponsorCollaboratorsModule.leadSponsor.name', 'sponsorCollaboratorsModule.leadSponsor.class',
        'designModule.studyType', 'designModule.phases', 'designModule.enrollmentInfo.count',
        'statusModule.overallStatus', 'statusModule.startDateStruct.date', 'conditionsModule.conditions',
        'armsInterventionsModule.interventions', 'eligibilityModule.minimumAge', 'eligibilityModule.maximumAge',
        'eligibilityModule.sex', 'eligibilityModule.healthyVolunteers', 'eligibilityModule.eligibilityCriteria'
    ]) AS field
), touched AS (
    SELECT load_at, nct_id, count(field) > 0 AS trials, bool_or(field LIKE '%.eligibilityCriteria') AS criteria
    FROM payload_changes
    LEFT JOIN modelled ON path = field OR starts_with(path, field || '.') OR starts_with(path, field || '[]')
    GROUP BY ALL
)
SELECT load_at, count(*) AS updated, count(*) - count(trials) AS unchanged,
    count(*) FILTER (trials) AS trials_changed, count(*) FILTER (criteria) AS criteria_changed
FROM payload_versions LEFT JOIN touched USING (load_at, nct_id)
WHERE version_no > 1
GROUP BY ALL
