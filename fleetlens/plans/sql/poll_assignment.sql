-- Poll of every distinct line: the latest trigger seq at or before it, per device.
WITH d AS (SELECT DISTINCT device_id, seq, channel, line FROM device_lines)
SELECT device_id, seq, channel,
       max(CASE WHEN channel = 'top' AND contains(line, 'Mem') THEN seq END)
           OVER (PARTITION BY device_id ORDER BY seq
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS poll_id
FROM d
