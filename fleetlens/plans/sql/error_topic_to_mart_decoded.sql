-- Error records decoded from their JSON string, in both log layouts.
WITH r AS (
    SELECT coalesce(decode(key), 'default') AS device_id, "partition", "offset" AS seq,
           "timestamp" AS ingested_at,
           CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'VARCHAR'
                THEN json_extract_string(decode(value), '$') END AS raw_log
    FROM topic_messages WHERE topic = 'Android_Error_Log'),
g AS (SELECT *,
             regexp_matches(raw_log, '(\d{2}-\d{2}) (\d{2}:\d{2}:\d{2}\.\d{3})(?:\s+(\d+)\s+(\d+))?\s+(\w+) (\w+): (.+)') AS ok,
             regexp_extract(raw_log, '(\d{2}-\d{2}) (\d{2}:\d{2}:\d{2}\.\d{3})(?:\s+(\d+)\s+(\d+))?\s+(\w+) (\w+): (.+)',
                            ['d', 't', 'pid', 'tid', 'p', 'tag', 'm']) AS x
      FROM r)
SELECT device_id, "partition", seq, ingested_at, raw_log,
       CASE WHEN raw_log IS NULL THEN NULL WHEN ok THEN x.d ELSE '' END AS "Date",
       CASE WHEN raw_log IS NULL THEN NULL WHEN ok THEN x.t ELSE '' END AS "Time",
       CASE WHEN raw_log IS NULL THEN NULL WHEN ok THEN x.p || ' ' || x.tag ELSE '' END AS "LogType",
       CASE WHEN raw_log IS NULL THEN NULL WHEN ok THEN x.m ELSE '' END AS "ErrorMessage"
FROM g
