-- Resource mart after merging the whole topic by (partition, seq): one row per record.
WITH r AS (
    SELECT coalesce(decode(key), 'default') AS device_id, "partition", "offset" AS seq,
           "timestamp" AS ingested_at, decode(value) AS v
    FROM topic_messages WHERE topic = 'Android_System_Resource'),
o AS (SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS doc FROM r),
f AS (
    SELECT *,
           CASE WHEN json_type(doc, '$.memory_info') = 'OBJECT' THEN true END AS has_mem,
           [CASE WHEN json_type(doc, '$.memory_info.Total') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                     THEN CAST(CAST(json_extract(doc, '$.memory_info.Total') AS FLOAT) AS DOUBLE) END,
            CASE WHEN json_type(doc, '$.memory_info.Used') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                     THEN CAST(CAST(json_extract(doc, '$.memory_info.Used') AS FLOAT) AS DOUBLE) END,
            CASE WHEN json_type(doc, '$.memory_info.Free') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                     THEN CAST(CAST(json_extract(doc, '$.memory_info.Free') AS FLOAT) AS DOUBLE) END] AS mem
    FROM o)
SELECT device_id, "partition", seq, ingested_at,
       json_extract_string(doc, '$.created_at') AS created_at,
       CASE WHEN has_mem THEN mem END AS memory_info,
       json_extract_string(doc, '$.cpu_usage') AS cpu_usage,
       json_extract_string(doc, '$.battery_level') AS battery_level
FROM f
