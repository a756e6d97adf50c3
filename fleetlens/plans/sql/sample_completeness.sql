-- Per device: samples, and those whose poll yields memory, CPU, battery, all three.
WITH d AS (SELECT DISTINCT device_id, seq, channel, line FROM device_lines),
k AS (
    SELECT *, CASE WHEN channel = 'top' AND contains(line, 'Mem') THEN 'trigger'
                   WHEN channel = 'cpuinfo' AND contains(line, 'TOTAL') THEN 'cpu'
                   WHEN channel = 'battery' AND contains(line, 'level') THEN 'battery' END AS kind
    FROM d),
p AS (
    SELECT *, max(CASE WHEN kind = 'trigger' THEN seq END)
                  OVER (PARTITION BY device_id ORDER BY seq
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS poll_id
    FROM k WHERE kind IS NOT NULL),
g AS (
    SELECT device_id, poll_id,
           bool_or(kind = 'trigger' AND regexp_matches(line,
               'Mem:\s+(\d+)K total,\s+(\d+)K used,\s+(\d+)K free')) AS m,
           bool_or(kind = 'cpu') AS c, bool_or(kind = 'battery') AS b
    FROM p WHERE poll_id IS NOT NULL GROUP BY device_id, poll_id)
SELECT device_id, CAST(count(*) AS BIGINT) AS samples,
       CAST(count(*) FILTER (WHERE m) AS BIGINT) AS with_memory,
       CAST(count(*) FILTER (WHERE c) AS BIGINT) AS with_cpu,
       CAST(count(*) FILTER (WHERE b) AS BIGINT) AS with_battery,
       CAST(count(*) FILTER (WHERE m AND c AND b) AS BIGINT) AS complete
FROM g GROUP BY device_id
