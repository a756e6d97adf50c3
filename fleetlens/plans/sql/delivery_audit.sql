WITH captured AS (
  SELECT device_id, CAST(captured_at AS DATE) AS day, count(*) AS captured
  FROM (SELECT DISTINCT device_id, seq, captured_at FROM device_lines WHERE channel = 'top' AND contains(line, 'Mem'))
  GROUP BY ALL),
records AS (
  SELECT key, value, CASE WHEN json_valid(decode(value)) THEN decode(value) END AS body
  FROM topic_messages WHERE topic = 'Android_System_Resource'),
published AS (
  SELECT coalesce(decode(key), 'default') AS device_id,
         CAST(try_strptime(body ->> '$.created_at', '%Y-%m-%d %H:%M:%S') AS DATE) AS day,
         count(*) AS published, count(*) - count(DISTINCT {'k': key, 'v': value}) AS resent
  FROM records GROUP BY ALL),
stored AS (
  SELECT fullDocument ->> '$.device_id' AS device_id,
         CAST(try_strptime(fullDocument ->> '$.created_at', '%Y-%m-%d %H:%M:%S') AS DATE) AS day,
         count(DISTINCT documentKey) AS stored
  FROM mart_changes
  WHERE coll = 'AndroidResourceMonitoring' AND operationType = 'insert' AND json_valid(fullDocument)
    AND fullDocument ->> '$.device_id' IS NOT NULL
  GROUP BY ALL)
SELECT device_id, day, CAST(coalesce(sum(captured), 0) AS BIGINT) AS captured,
       CAST(coalesce(sum(published), 0) AS BIGINT) AS published, CAST(coalesce(sum(resent), 0) AS BIGINT) AS resent,
       CAST(coalesce(sum(stored), 0) AS BIGINT) AS stored
FROM (FROM captured UNION ALL BY NAME FROM published UNION ALL BY NAME FROM stored)
GROUP BY ALL
