WITH rows AS (SELECT DISTINCT * FROM device_lines WHERE device_id IS NOT NULL),
memory AS (
  SELECT device_id, avg(CAST(m[2] AS DOUBLE) / CAST(m[1] AS DOUBLE)) AS used_ratio
  FROM (SELECT device_id, regexp_extract_all(line, 'Mem:\s+(\d+)K total,\s+(\d+)K used,\s+(\d+)K free', 1)[1] AS a,
               regexp_extract_all(line, 'Mem:\s+(\d+)K total,\s+(\d+)K used,\s+(\d+)K free', 2)[1] AS b, [a, b] AS m
        FROM rows WHERE channel = 'top')
  WHERE CAST(m[1] AS BIGINT) > 0 GROUP BY device_id),
levels AS (
  SELECT device_id, seq, captured_at, CAST(trim(split_part(line, ':', 2)) AS BIGINT) AS level
  FROM rows WHERE channel = 'battery' AND contains(line, 'level') AND captured_at IS NOT NULL
    AND regexp_full_match(trim(split_part(line, ':', 2)), '[0-9]+')),
days AS (
  SELECT device_id, first(level ORDER BY captured_at, seq) - last(level ORDER BY captured_at, seq) AS fell,
         epoch_us(max(captured_at)) - epoch_us(min(captured_at)) AS us
  FROM levels GROUP BY device_id, CAST(captured_at AS DATE)),
drain AS (SELECT device_id, sum(fell / (us / 3.6e9)) AS drops, count(*) AS days FROM days WHERE us > 0 GROUP BY device_id),
errors AS (
  SELECT device_id, epoch_us(captured_at) - lag(epoch_us(captured_at)) OVER (PARTITION BY device_id ORDER BY captured_at, seq) AS gap
  FROM rows WHERE channel = 'logcat' AND captured_at IS NOT NULL
    AND regexp_matches(line, '^\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}\s+(\d+\s+\d+\s+)?[EF] ')),
crashes AS (SELECT device_id, count(*) AS sessions FROM errors WHERE gap IS NULL OR gap >= 300000000 GROUP BY device_id)
SELECT model, count(*) AS devices, avg(used_ratio) AS avg_used_ratio, sum(drops) / sum(days) AS avg_drop_per_hour,
       CAST(coalesce(sum(sessions), 0) AS BIGINT) AS crash_sessions
FROM (SELECT DISTINCT device_id FROM rows)
LEFT JOIN (SELECT DISTINCT device_id, model FROM device_registry) USING (device_id)
LEFT JOIN memory USING (device_id) LEFT JOIN drain USING (device_id) LEFT JOIN crashes USING (device_id)
GROUP BY model
