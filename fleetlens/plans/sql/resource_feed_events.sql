-- Resource-collection events of any operation, with the stored document as columns.
WITH e AS (SELECT DISTINCT * FROM mart_changes WHERE coll = 'AndroidResourceMonitoring'),
d AS (SELECT *, CASE WHEN json_valid(fullDocument) AND json_type(fullDocument) = 'OBJECT'
                     THEN fullDocument END AS doc FROM e)
SELECT _id AS token, "operationType" AS operation, "wallTime" AS wall_time,
       json_extract_string(doc, '$.device_id') AS device_id,
       TRY_CAST(json_extract(doc, '$.seq') AS BIGINT) AS seq,
       json_extract_string(doc, '$.created_at') AS created_at,
       TRY_CAST(json_extract(doc, '$.memory_info') AS DOUBLE[]) AS memory_info,
       json_extract_string(doc, '$.cpu_usage') AS cpu_usage,
       json_extract_string(doc, '$.battery_level') AS battery_level
FROM d
