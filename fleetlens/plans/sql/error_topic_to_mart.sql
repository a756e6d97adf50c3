-- Error-log records split as the mart job does, the JSON text kept.
WITH r AS (
    SELECT coalesce(decode(key), 'default') AS device_id, "partition", "offset" AS seq,
           "timestamp" AS ingested_at, decode(value) AS raw_log
    FROM topic_messages WHERE topic = 'Android_Error_Log'),
g AS (SELECT *, regexp_extract(raw_log, '(\d{2}-\d{2}) (\d{2}:\d{2}:\d{2}\.\d{3}) (\w+ \w+): (.+)',
                               ['d', 't', 'l', 'm']) AS x FROM r)
SELECT device_id, "partition", seq, ingested_at, raw_log,
       x.d AS "Date", x.t AS "Time", x.l AS "LogType", x.m AS "ErrorMessage"
FROM g
