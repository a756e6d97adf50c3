-- Least-squares battery trend over each device's last 24 hours of readings.
WITH r AS (
    SELECT DISTINCT device_id, seq, captured_at,
           CASE WHEN contains(line, ':')
                THEN regexp_replace(split_part(line, ':', 2), '^\s+|\s+$', '', 'g') END AS lv
    FROM device_lines
    WHERE channel = 'battery' AND contains(line, 'level') AND captured_at IS NOT NULL),
l AS (SELECT device_id, captured_at, CAST(TRY_CAST(lv AS BIGINT) AS DOUBLE) AS y FROM r
      WHERE regexp_matches(lv, '^\d+$')),
m AS (SELECT device_id, max(captured_at) AS latest FROM l GROUP BY device_id),
x AS (SELECT l.device_id, m.latest, l.captured_at, l.y,
             (epoch_us(l.captured_at) - epoch_us(m.latest)) / 3.6e9 AS x
      FROM l JOIN m USING (device_id)
      WHERE epoch_us(l.captured_at) >= epoch_us(m.latest) - CAST(24 AS BIGINT) * 3600 * 1000000),
f AS (SELECT device_id, latest, count(*) AS readings, count(DISTINCT captured_at) AS times,
             regr_slope(y, x) AS b, regr_intercept(y, x) AS a
      FROM x GROUP BY device_id, latest)
SELECT device_id, CAST(readings AS BIGINT) AS readings, b AS slope_per_hour, a AS level_now,
       CASE WHEN b < 0 AND a > 0
            THEN make_timestamp(epoch_us(latest) + CAST(round(-a / b * 3.6e9) AS BIGINT)) END AS runout_at
FROM f WHERE readings >= 3 AND times >= 2
