-- Latest keyed resource record per device (timestamp, then offset, then partition).
WITH r AS (
    SELECT decode(key) AS device_id, "partition", "offset", decode(value) AS v,
           row_number() OVER (PARTITION BY key ORDER BY "timestamp" DESC, "offset" DESC,
                                                    "partition" DESC) AS rk
    FROM topic_messages WHERE topic = 'Android_System_Resource' AND key IS NOT NULL),
j AS (SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS o
      FROM r WHERE rk = 1)
SELECT device_id, "partition", "offset",
       json_extract_string(o, '$.created_at') AS created_at,
       json_extract_string(o, '$.cpu_usage') AS cpu_usage,
       json_extract_string(o, '$.battery_level') AS battery_level,
       CASE WHEN json_type(o, '$.memory_info.Total') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN CAST(CAST(json_extract(o, '$.memory_info.Total') AS FLOAT) AS DOUBLE) END AS total_gb,
       CASE WHEN json_type(o, '$.memory_info.Used') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN CAST(CAST(json_extract(o, '$.memory_info.Used') AS FLOAT) AS DOUBLE) END AS used_gb,
       CASE WHEN json_type(o, '$.memory_info.Free') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN CAST(CAST(json_extract(o, '$.memory_info.Free') AS FLOAT) AS DOUBLE) END AS free_gb
FROM j
