-- uses: batch_records, sound_loads
WITH offered AS (
    SELECT DISTINCT load_at, nct_id FROM batch_records SEMI JOIN sound_loads USING (load_at)
), judged AS (
    SELECT load_at,
        nct_id IN (SELECT nct_id FROM studies_raw) OR load_at > min(load_at) OVER (PARTITION BY nct_id) AS known
    FROM offered
), loads AS (
    SELECT load_at, count(*) FILTER (NOT known) AS inserted, count(*) FILTER (known) AS updated
    FROM (SELECT DISTINCT load_at FROM batch_lines) LEFT JOIN judged USING (load_at)
    GROUP BY ALL
), sized AS (
    SELECT *, (SELECT count(*) FROM studies_raw) + sum(inserted) OVER (ORDER BY load_at)::BIGINT AS rows_after
    FROM loads
)
SELECT load_at, sound_loads.landed IS NULL AS aborted, rows_after - inserted AS rows_before,
    coalesce(sound_loads.landed, 0) AS landed, inserted, updated, rows_after
FROM sized LEFT JOIN sound_loads USING (load_at)
