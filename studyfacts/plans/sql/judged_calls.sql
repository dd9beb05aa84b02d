-- Each call once, with its answer, the first thing wrong with it, and its billed tokens.
WITH parsed AS (
    SELECT DISTINCT *, TRY_CAST(reply AS JSON) AS envelope, envelope -> '$.structured_output[0].raw_message' AS answer
    FROM model_replies
), offences AS (
    SELECT *,
        list_min([k FOR k IN numbers || flags IF k NOT IN json_keys(answer)]) AS missing,
        list_min([k FOR k IN json_keys(answer) IF NOT list_contains(numbers || flags, k)]) AS extra,
        list_min(
            [k FOR k IN numbers IF json_type(answer, k) NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')]
            || [k FOR k IN flags IF json_type(answer, k) <> 'BOOLEAN']
        ) AS mistyped
    FROM (
        SELECT *, ['min_bmi', 'max_bmi', 'hba1c_threshold'] AS numbers,
            ['requires_diabetes', 'excludes_diabetes', 'excludes_prior_bariatric_surgery', 'excludes_pregnancy'] AS flags
        FROM parsed
    )
)
SELECT call_id, run_name, nct_id, called_at, logged_at,
    CASE
        WHEN reply IS NULL THEN 'no_reply'
        WHEN envelope IS NULL THEN 'not_json'
        WHEN json_type(answer) IS DISTINCT FROM 'OBJECT' THEN 'no_answer'
        WHEN missing IS NOT NULL THEN 'missing_key'
        WHEN extra IS NOT NULL THEN 'extra_key'
        WHEN mistyped IS NOT NULL THEN 'wrong_type'
    END AS reason,
    if(json_type(answer) = 'OBJECT', coalesce(missing, extra, mistyped), NULL) AS offender,
    reason IS NULL AS valid,
    if(valid, answer, NULL) AS facts,
    if(json_type(envelope, '$.usage.prompt_tokens') LIKE '%BIGINT',
        (envelope ->> '$.usage.prompt_tokens')::BIGINT, NULL) AS prompt_tokens,
    if(json_type(envelope, '$.usage.completion_tokens') LIKE '%BIGINT',
        (envelope ->> '$.usage.completion_tokens')::BIGINT, NULL) AS completion_tokens
FROM offences
