-- Per device and UTC hour of resource records (each key and value once): statistics.
WITH r AS (
    SELECT key, value, min(("timestamp", "partition", "offset")) AS f
    FROM topic_messages WHERE topic = 'Android_System_Resource' AND key IS NOT NULL
    GROUP BY key, value),
p AS (
    SELECT decode(key) AS device_id, f[1] AS ts,
           CASE WHEN json_valid(decode(value)) THEN decode(value) END AS v FROM r),
x AS (
    SELECT device_id, ts,
           CASE WHEN json_type(v, '$.memory_info.Used') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN CAST(json_extract(v, '$.memory_info.Used') AS DOUBLE) END AS used_gb,
           CASE WHEN json_type(v, '$.memory_info.Total') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN CAST(json_extract(v, '$.memory_info.Total') AS DOUBLE) END AS total_gb,
           json_extract_string(v, '$.cpu_usage') AS cpu_t,
           json_extract_string(v, '$.battery_level') AS bat_t
    FROM p)
SELECT device_id, date_trunc('hour', timezone('UTC', ts)) AS hour, CAST(count(*) AS BIGINT) AS samples,
       CAST(count(*) FILTER (WHERE used_gb IS NOT NULL AND total_gb > 0) AS BIGINT) AS mem_samples,
       avg(used_gb / total_gb) FILTER (WHERE used_gb IS NOT NULL AND total_gb > 0) AS avg_used_ratio,
       max(used_gb) AS max_used_gb,
       avg(CASE WHEN regexp_matches(cpu_t, '^-?\d+(\.\d+)?$') THEN CAST(cpu_t AS DOUBLE) END) AS avg_cpu,
       min(CASE WHEN regexp_matches(bat_t, '^-?\d+(\.\d+)?$') THEN CAST(bat_t AS DOUBLE) END) AS min_battery,
       max(CASE WHEN regexp_matches(bat_t, '^-?\d+(\.\d+)?$') THEN CAST(bat_t AS DOUBLE) END) AS max_battery
FROM x GROUP BY 1, 2
