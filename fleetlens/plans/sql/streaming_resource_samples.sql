-- Samples as the stream assembles them: total and used kilobytes, first CPU and battery text.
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
           max(line) FILTER (WHERE seq = poll_id) AS tline,
           arg_min(line, seq) FILTER (WHERE kind = 'cpu') AS cline,
           arg_min(line, seq) FILTER (WHERE kind = 'battery') AS bline
    FROM p WHERE poll_id IS NOT NULL GROUP BY device_id, poll_id)
SELECT device_id, poll_id AS seq,
       TRY_CAST(NULLIF(regexp_extract(tline, 'Mem:\s+(\d+)K total,\s+(\d+)K used,', 1), '') AS BIGINT) AS total_kb,
       TRY_CAST(NULLIF(regexp_extract(tline, 'Mem:\s+(\d+)K total,\s+(\d+)K used,', 2), '') AS BIGINT) AS used_kb,
       regexp_replace(split_part(cline, '%', 1), '^\s+|\s+$', '', 'g') AS cpu_usage,
       CASE WHEN contains(bline, ':')
            THEN regexp_replace(split_part(bline, ':', 2), '^\s+|\s+$', '', 'g') END AS battery_level
FROM g
