-- Daily battery drop per hour between the first and last reading of the day.
WITH r AS (
    SELECT DISTINCT device_id, seq, captured_at,
           CASE WHEN contains(line, ':')
                THEN regexp_replace(split_part(line, ':', 2), '^\s+|\s+$', '', 'g') END AS lv
    FROM device_lines
    WHERE channel = 'battery' AND contains(line, 'level') AND captured_at IS NOT NULL),
l AS (SELECT device_id, seq, captured_at, CAST(timezone('UTC', captured_at) AS DATE) AS day,
             TRY_CAST(lv AS BIGINT) AS level FROM r WHERE regexp_matches(lv, '^\d+$')),
g AS (SELECT device_id, day, count(*) AS readings,
             arg_min(level, (captured_at, seq)) AS first_level,
             arg_max(level, (captured_at, seq)) AS last_level,
             min(captured_at) AS t0, max(captured_at) AS t1
      FROM l GROUP BY device_id, day)
SELECT device_id, day, CAST(readings AS BIGINT) AS readings, first_level, last_level,
       (first_level - last_level) / ((epoch_us(t1) - epoch_us(t0)) / 3.6e9) AS drop_per_hour
FROM g WHERE t0 < t1
