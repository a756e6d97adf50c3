-- Per UTC day: devices with memory readings, samples, mean used share, hot devices.
WITH r AS (
    SELECT key, value, min(("timestamp", "partition", "offset")) AS f
    FROM topic_messages WHERE topic = 'Android_System_Resource' AND key IS NOT NULL
    GROUP BY key, value),
p AS (SELECT decode(key) AS device_id, CAST(timezone('UTC', f[1]) AS DATE) AS day,
             CASE WHEN json_valid(decode(value)) THEN decode(value) END AS v FROM r),
x AS (
    SELECT device_id, day,
           CASE WHEN json_type(v, '$.memory_info.Used') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN CAST(json_extract(v, '$.memory_info.Used') AS DOUBLE) END AS used_gb,
           CASE WHEN json_type(v, '$.memory_info.Total') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN CAST(json_extract(v, '$.memory_info.Total') AS DOUBLE) END AS total_gb
    FROM p),
m AS (SELECT device_id, day, used_gb / total_gb AS ratio FROM x
      WHERE used_gb IS NOT NULL AND total_gb > 0),
dd AS (SELECT day, device_id, avg(ratio) AS dev_mean FROM m GROUP BY ALL)
SELECT m.day, CAST(count(DISTINCT m.device_id) AS BIGINT) AS devices,
       CAST(count(*) AS BIGINT) AS samples, avg(ratio) AS mean_ratio,
       CAST((SELECT count(*) FROM dd WHERE dd.day = m.day AND dev_mean > 0.9) AS BIGINT) AS hot_devices
FROM m GROUP BY m.day
