-- As the only element of a list, a document gives a list of values for every path.
WITH listed AS (
    SELECT nct_id, '[' || payload || ']' AS doc FROM studies_raw WHERE json_valid(payload)
), reached(nct_id, path, found) AS (
    SELECT nct_id, '$.hasResults',
        json_extract(doc, '$[*].hasResults') FROM listed
    UNION ALL
    SELECT nct_id, '$.protocolSection.designModule.phases[]',
        json_extract(doc, '$[*].protocolSection.designModule.phases[*]') FROM listed
    UNION ALL
    SELECT nct_id, '$.protocolSection.designModule.enrollmentInfo.count',
        json_extract(doc, '$[*].protocolSection.designModule.enrollmentInfo.count') FROM listed
    UNION ALL
    SELECT nct_id, '$.protocolSection.sponsorCollaboratorsModule.collaborators[].name',
        json_extract(doc, '$[*].protocolSection.sponsorCollaboratorsModule.collaborators[*].name') FROM listed
    UNION ALL
    SELECT nct_id, '$.protocolSection.contactsLocationsModule.locations[].city',
        json_extract(doc, '$[*].protocolSection.contactsLocationsModule.locations[*].city') FROM listed
    UNION ALL
    SELECT nct_id, '$.protocolSection.outcomesModule.primaryOutcomes',
        json_extract(doc, '$[*].protocolSection.outcomesModule.primaryOutcomes') FROM listed
    UNION ALL
    SELECT nct_id, '$.protocolSection.oversightModule',
        json_extract(doc, '$[*].protocolSection.oversightModule') FROM listed
), typed AS (
    SELECT *, CASE json_type(value)
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number' WHEN 'DOUBLE' THEN 'number'
        ELSE coalesce(lower(json_type(value)), 'null')
    END AS kind
    FROM (SELECT nct_id, path, generate_subscripts(found, 1) AS place, unnest(found) AS value FROM reached)
)
SELECT nct_id, path, place::INTEGER AS position, kind AS json_type,
    if(kind = 'string', value ->> '$', NULL) AS text_value,
    if(kind = 'number', value::DOUBLE, NULL) AS number_value,
    if(kind = 'boolean', value::BOOLEAN, NULL) AS boolean_value,
    CASE kind WHEN 'object' THEN len(json_keys(value)) WHEN 'array' THEN json_array_length(value) END::INTEGER AS children
FROM typed
