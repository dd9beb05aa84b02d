-- uses: documents
SELECT
    nct_id,
    doc ->> '$.identificationModule.briefTitle' AS title,
    doc ->> '$.identificationModule.officialTitle' AS official_title,
    doc ->> '$.sponsorCollaboratorsModule.leadSponsor.name' AS lead_sponsor,
    doc ->> '$.sponsorCollaboratorsModule.leadSponsor.class' AS sponsor_class,
    doc ->> '$.designModule.studyType' AS study_type,
    from_json(doc -> '$.designModule.phases', '["VARCHAR"]') AS phases,
    TRY_CAST(doc ->> '$.designModule.enrollmentInfo.count' AS BIGINT) AS enrollment,
    doc ->> '$.statusModule.overallStatus' AS overall_status,
    doc ->> '$.statusModule.startDateStruct.date' AS start_date_raw,
    from_json(doc -> '$.conditionsModule.conditions', '["VARCHAR"]') AS conditions,
    from_json(
        doc -> '$.armsInterventionsModule.interventions',
        '[{"type": "VARCHAR", "name": "VARCHAR", "description": "VARCHAR"}]'
    ) AS interventions,
    doc ->> '$.eligibilityModule.minimumAge' AS min_age_raw,
    doc ->> '$.eligibilityModule.maximumAge' AS max_age_raw,
    doc ->> '$.eligibilityModule.sex' AS sex,
    TRY_CAST(doc ->> '$.eligibilityModule.healthyVolunteers' AS BOOLEAN) AS healthy_volunteers,
    doc ->> '$.eligibilityModule.eligibilityCriteria' AS criteria_text,
    source_batch,
    ingested_at
FROM documents
