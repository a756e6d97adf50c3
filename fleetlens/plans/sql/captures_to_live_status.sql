-- Last poll of every device, through the message and the mart, formatted for display.
WITH d AS (SELECT DISTINCT device_id, seq, captured_at, channel, line FROM device_lines),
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
last AS (SELECT device_id, max(poll_id) AS poll_id FROM p GROUP BY device_id),
g AS (
    SELECT p.device_id, p.poll_id,
           max(line) FILTER (WHERE seq = p.poll_id) AS tline,
           max(captured_at) FILTER (WHERE seq = p.poll_id) AS tat,
           arg_min(line, seq) FILTER (WHERE kind = 'cpu') AS cline,
           arg_min(line, seq) FILTER (WHERE kind = 'battery') AS bline
    FROM p JOIN last USING (device_id, poll_id) GROUP BY p.device_id, p.poll_id),
m AS (
    SELECT *, regexp_extract(tline, 'Mem:\s+(\d+)K total,\s+(\d+)K used,\s+(\d+)K free',
                             ['t', 'u', 'f']) AS mem FROM g),
v AS (
    SELECT device_id, poll_id AS seq, strftime(timezone('UTC', tat), '%Y-%m-%d %H:%M:%S') AS time,
           regexp_replace(split_part(cline, '%', 1), '^\s+|\s+$', '', 'g') AS cpu,
           CASE WHEN contains(bline, ':')
                THEN regexp_replace(split_part(bline, ':', 2), '^\s+|\s+$', '', 'g') END AS battery,
           floor(CAST(CAST(round_even(TRY_CAST(NULLIF(mem.t, '') AS BIGINT) / 1048576.0, 2) AS FLOAT) AS DOUBLE) * 10) / 10 AS t,
           floor(CAST(CAST(round_even(TRY_CAST(NULLIF(mem.u, '') AS BIGINT) / 1048576.0, 2) AS FLOAT) AS DOUBLE) * 10) / 10 AS u,
           floor(CAST(CAST(round_even(TRY_CAST(NULLIF(mem.f, '') AS BIGINT) / 1048576.0, 2) AS FLOAT) AS DOUBLE) * 10) / 10 AS f
    FROM m)
SELECT device_id, seq, time, cpu || '%' AS cpu, battery || '%' AS battery,
       CASE WHEN t = floor(t) THEN CAST(CAST(t AS BIGINT) AS VARCHAR) ELSE CAST(t AS VARCHAR) END || ' GB' AS total_gb,
       CASE WHEN u = floor(u) THEN CAST(CAST(u AS BIGINT) AS VARCHAR) ELSE CAST(u AS VARCHAR) END || ' GB' AS used_gb,
       CASE WHEN f = floor(f) THEN CAST(CAST(f AS BIGINT) AS VARCHAR) ELSE CAST(f AS VARCHAR) END || ' GB' AS free_gb
FROM v
