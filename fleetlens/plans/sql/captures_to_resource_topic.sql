-- Published resource messages: one JSON object per trigger, every field present.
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
g AS (
    SELECT device_id, poll_id,
           max(line) FILTER (WHERE seq = poll_id) AS tline,
           max(captured_at) FILTER (WHERE seq = poll_id) AS tat,
           arg_min(line, seq) FILTER (WHERE kind = 'cpu') AS cline,
           arg_min(line, seq) FILTER (WHERE kind = 'battery') AS bline
    FROM p WHERE poll_id IS NOT NULL GROUP BY device_id, poll_id),
m AS (
    SELECT *, regexp_extract(tline, 'Mem:\s+(\d+)K total,\s+(\d+)K used,\s+(\d+)K free',
                             ['t', 'u', 'f']) AS mem
    FROM g),
s AS (
    SELECT device_id, poll_id AS seq,
           strftime(timezone('UTC', tat), '%Y-%m-%d %H:%M:%S') AS created_at,
           round_even(TRY_CAST(NULLIF(mem.t, '') AS BIGINT) / 1048576.0, 2) AS total_gb,
           round_even(TRY_CAST(NULLIF(mem.u, '') AS BIGINT) / 1048576.0, 2) AS used_gb,
           round_even(TRY_CAST(NULLIF(mem.f, '') AS BIGINT) / 1048576.0, 2) AS free_gb,
           regexp_replace(split_part(cline, '%', 1), '^\s+|\s+$', '', 'g') AS cpu_usage,
           CASE WHEN contains(bline, ':')
                THEN regexp_replace(split_part(bline, ':', 2), '^\s+|\s+$', '', 'g') END AS battery_level
    FROM m)
SELECT device_id, seq,
       CAST(json_object('created_at', created_at,
                        'memory_info', CASE WHEN total_gb IS NOT NULL
                                            THEN json_object('Total', total_gb, 'Used', used_gb, 'Free', free_gb) END,
                        'cpu_usage', cpu_usage, 'battery_level', battery_level) AS VARCHAR) AS payload
FROM s
