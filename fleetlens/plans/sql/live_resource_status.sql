-- Live status per device: newest document, readings with '%', memory floored and in GB.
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
      FROM c WHERE device_id IS NOT NULL),
v AS (SELECT device_id, seq, created_at, cpu_usage, battery_level,
             floor(CAST(CAST(memory_info[1] AS FLOAT) AS DOUBLE) * 10) / 10 AS t,
             floor(CAST(CAST(memory_info[2] AS FLOAT) AS DOUBLE) * 10) / 10 AS u,
             floor(CAST(CAST(memory_info[3] AS FLOAT) AS DOUBLE) * 10) / 10 AS f
      FROM r WHERE rk = 1)
SELECT device_id, seq, created_at AS time, cpu_usage || '%' AS cpu, battery_level || '%' AS battery,
       CASE WHEN t = floor(t) THEN CAST(CAST(t AS BIGINT) AS VARCHAR) ELSE CAST(t AS VARCHAR) END || ' GB' AS total_gb,
       CASE WHEN u = floor(u) THEN CAST(CAST(u AS BIGINT) AS VARCHAR) ELSE CAST(u AS VARCHAR) END || ' GB' AS used_gb,
       CASE WHEN f = floor(f) THEN CAST(CAST(f AS BIGINT) AS VARCHAR) ELSE CAST(f AS VARCHAR) END || ' GB' AS free_gb
FROM v
