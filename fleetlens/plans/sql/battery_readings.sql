-- Battery level: the second ':'-field stripped, and its value when only digits.
WITH d AS (
    SELECT DISTINCT device_id, seq,
           CASE WHEN contains(line, ':')
                THEN regexp_replace(split_part(line, ':', 2), '^\s+|\s+$', '', 'g')
           END AS battery_level
    FROM device_lines
    WHERE channel = 'battery' AND contains(line, 'level'))
SELECT device_id, seq, battery_level,
       CASE WHEN regexp_matches(battery_level, '^\d+$')
            THEN TRY_CAST(battery_level AS BIGINT) END AS level_pct
FROM d
