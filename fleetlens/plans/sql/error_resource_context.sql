-- Each error line with the latest usable reading of every kind before it, by arrival order alone.
WITH d AS (SELECT DISTINCT device_id, seq, channel, line FROM device_lines),
r AS (
    SELECT device_id, seq,
           CASE WHEN channel = 'logcat' THEN regexp_extract(line,
               '^\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}\s+(?:\d+\s+\d+\s+)?([VDIWEF]) ', 1) END AS priority,
           CASE WHEN channel = 'top' THEN regexp_extract(line,
               'Mem:\s+(\d+)K total,\s+(\d+)K used,\s+(\d+)K free', ['t', 'u', 'f']) END AS m,
           CASE WHEN channel = 'cpuinfo' AND contains(line, 'TOTAL')
                THEN regexp_replace(split_part(line, '%', 1), '^\s+|\s+$', '', 'g') END AS c,
           CASE WHEN channel = 'battery' AND contains(line, 'level') AND contains(line, ':')
                THEN regexp_replace(split_part(line, ':', 2), '^\s+|\s+$', '', 'g') END AS b
    FROM d),
u AS (
    SELECT device_id, seq, priority,
           CASE WHEN TRY_CAST(m.t AS BIGINT) > 0 THEN TRY_CAST(m.u AS BIGINT) / TRY_CAST(m.t AS BIGINT) END AS used_ratio,
           CASE WHEN regexp_full_match(c, '\d+(\.\d+)?') THEN CAST(c AS DOUBLE) END AS cpu_pct,
           CASE WHEN regexp_full_match(b, '\d+') THEN TRY_CAST(b AS BIGINT) END AS battery_pct
    FROM r),
w AS (
    SELECT device_id, seq, priority, last_value(used_ratio IGNORE NULLS) OVER o AS used_ratio,
           last_value(cpu_pct IGNORE NULLS) OVER o AS cpu_pct, last_value(battery_pct IGNORE NULLS) OVER o AS battery_pct
    FROM u WINDOW o AS (PARTITION BY device_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT * FROM w WHERE priority IN ('E', 'F')
