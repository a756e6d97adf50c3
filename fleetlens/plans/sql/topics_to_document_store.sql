-- One document for each record of both topics: parsed fields of resource messages, split text of error messages.
WITH r AS (SELECT "partition", "offset" AS seq, topic, decode(value) AS v FROM topic_messages
           WHERE topic IN ('Android_System_Resource', 'Android_Error_Log')),
o AS (SELECT *, CASE WHEN topic = 'Android_System_Resource' AND json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS doc,
             CASE WHEN topic = 'Android_Error_Log' THEN v END AS raw_log FROM r),
f AS (SELECT *, [CASE WHEN json_type(doc, '$.memory_info.' || k) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                      THEN CAST(CAST(json_extract(doc, '$.memory_info.' || k) AS FLOAT) AS DOUBLE) END
                 FOR k IN ['Total', 'Used', 'Free']] AS mem,
             regexp_extract(raw_log, '(\d{2}-\d{2}) (\d{2}:\d{2}:\d{2}\.\d{3}) (\w+ \w+): (.+)', ['d', 't', 'l', 'm']) AS x
      FROM o)
SELECT CASE WHEN topic = 'Android_Error_Log' THEN 'AndroidErrorLogMonitoring' ELSE 'AndroidResourceMonitoring' END AS collection,
       "partition", seq, json_extract_string(doc, '$.created_at') AS created_at,
       CASE WHEN json_type(doc, '$.memory_info') = 'OBJECT' THEN mem END AS memory_info,
       json_extract_string(doc, '$.cpu_usage') AS cpu_usage, json_extract_string(doc, '$.battery_level') AS battery_level,
       raw_log, x.d AS "Date", x.t AS "Time", x.l AS "LogType", x.m AS "ErrorMessage"
FROM f
