-- One alert per fall of the battery level to 15 or below, until it is above 15 again.
WITH r AS (
    SELECT DISTINCT device_id, seq, captured_at,
           CASE WHEN contains(line, ':')
                THEN regexp_replace(split_part(line, ':', 2), '^\s+|\s+$', '', 'g') END AS lv
    FROM device_lines WHERE channel = 'battery' AND contains(line, 'level')),
l AS (SELECT device_id, seq, captured_at, TRY_CAST(lv AS BIGINT) AS level FROM r
      WHERE regexp_matches(lv, '^\d+$')),
w AS (SELECT *, lag(level) OVER (PARTITION BY device_id ORDER BY seq) AS prev FROM l),
s AS (SELECT *, level <= 15 AS low, level <= 15 AND (prev IS NULL OR prev > 15) AS starts FROM w),
n AS (SELECT *, sum(CASE WHEN starts THEN 1 ELSE 0 END)
                    OVER (PARTITION BY device_id ORDER BY seq
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS alert_no FROM s)
SELECT device_id, min(seq) FILTER (WHERE starts) AS start_seq,
       max(captured_at) FILTER (WHERE starts) AS start_at,
       min(level) FILTER (WHERE low) AS min_level,
       min(seq) FILTER (WHERE NOT low) AS end_seq
FROM n WHERE alert_no > 0 GROUP BY device_id, alert_no
