-- Kilobyte memory readings of trigger lines and gigabytes rounded half-even.
WITH d AS (
    SELECT DISTINCT device_id, seq, line FROM device_lines
    WHERE channel = 'top' AND contains(line, 'Mem')),
m AS (
    SELECT device_id, seq,
           regexp_extract(line, 'Mem:\s+(\d+)K total,\s+(\d+)K used,\s+(\d+)K free',
                          ['t', 'u', 'f']) AS g
    FROM d),
k AS (
    SELECT device_id, seq,
           TRY_CAST(NULLIF(g.t, '') AS BIGINT) AS total_kb,
           TRY_CAST(NULLIF(g.u, '') AS BIGINT) AS used_kb,
           TRY_CAST(NULLIF(g.f, '') AS BIGINT) AS free_kb
    FROM m)
SELECT device_id, seq, total_kb, used_kb, free_kb,
       round_even(total_kb / 1048576.0, 2) AS total_gb,
       round_even(used_kb / 1048576.0, 2) AS used_gb,
       round_even(free_kb / 1048576.0, 2) AS free_gb
FROM k
