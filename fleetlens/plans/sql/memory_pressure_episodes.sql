-- Runs of three or more consecutive memory samples above 90 percent use.
WITH d AS (SELECT DISTINCT device_id, seq, line FROM device_lines
           WHERE channel = 'top' AND contains(line, 'Mem')),
m AS (SELECT device_id, seq,
             regexp_extract(line, 'Mem:\s+(\d+)K total,\s+(\d+)K used,\s+(\d+)K free', ['t', 'u', 'f']) AS g
      FROM d),
k AS (SELECT device_id, seq, TRY_CAST(NULLIF(g.t, '') AS BIGINT) AS total,
             TRY_CAST(NULLIF(g.u, '') AS BIGINT) AS used FROM m),
h AS (SELECT *, used > 0.9 * total AS hot FROM k WHERE total IS NOT NULL),
n AS (SELECT *, sum(CASE WHEN hot THEN 0 ELSE 1 END)
                    OVER (PARTITION BY device_id ORDER BY seq
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_no FROM h)
SELECT device_id, min(seq) AS first_seq, max(seq) AS last_seq, CAST(count(*) AS BIGINT) AS samples,
       max(used / total) AS peak_ratio
FROM n WHERE hot GROUP BY device_id, run_no HAVING count(*) >= 3
