-- CPU samples from 2026-03-08 on, scored against each device's earlier mean and deviation.
WITH r AS (
    SELECT key, value, min(("timestamp", "partition", "offset")) AS f
    FROM topic_messages WHERE topic = 'Android_System_Resource' AND key IS NOT NULL
    GROUP BY key, value),
p AS (SELECT decode(key) AS device_id, f[1] AS ts, f[2] AS "partition", f[3] AS "offset",
             CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
                  THEN json_extract_string(decode(value), '$.cpu_usage') END AS t FROM r),
c AS (SELECT device_id, ts, "partition", "offset", CAST(t AS DOUBLE) AS cpu FROM p
      WHERE regexp_matches(t, '^-?\d+(\.\d+)?$')),
b AS (SELECT device_id, count(*) AS n, avg(cpu) AS m, stddev_pop(cpu) AS s FROM c
      WHERE ts < TIMESTAMPTZ '2026-03-08 00:00:00+00' GROUP BY device_id)
SELECT c.device_id, c."partition", c."offset", c.cpu, (c.cpu - b.m) / b.s AS score,
       (c.cpu - b.m) / b.s > 3 AS anomalous
FROM c JOIN b USING (device_id)
WHERE c.ts >= TIMESTAMPTZ '2026-03-08 00:00:00+00' AND b.n >= 10 AND b.s > 0
