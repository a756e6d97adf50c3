-- Newest-arrived resource document per device (seq, then wall time, then token).
WITH e AS (SELECT DISTINCT * FROM mart_changes),
c AS (
    SELECT _id, "wallTime",
           json_extract_string(fullDocument, '$.device_id') AS device_id,
           TRY_CAST(json_extract(fullDocument, '$.seq') AS BIGINT) AS seq,
           json_extract_string(fullDocument, '$.created_at') AS created_at,
           TRY_CAST(json_extract(fullDocument, '$.memory_info') AS DOUBLE[]) AS memory_info,
           json_extract_string(fullDocument, '$.cpu_usage') AS cpu_usage,
           json_extract_string(fullDocument, '$.battery_level') AS battery_level
    FROM e
    WHERE coll = 'AndroidResourceMonitoring' AND "operationType" IN ('insert', 'replace')
      AND json_valid(fullDocument)),
r AS (SELECT *, row_number() OVER (PARTITION BY device_id
                                   ORDER BY seq DESC NULLS LAST, "wallTime" DESC, _id DESC) AS rk
      FROM c WHERE device_id IS NOT NULL)
SELECT device_id, seq, created_at, memory_info, cpu_usage, battery_level FROM r WHERE rk = 1
