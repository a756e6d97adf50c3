-- Lines captured more than 60 s before an earlier-arrived line of the same device.
WITH d AS (SELECT DISTINCT device_id, seq, channel, captured_at FROM device_lines
           WHERE captured_at IS NOT NULL),
h AS (SELECT *, max(captured_at) OVER (PARTITION BY device_id ORDER BY seq
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water
      FROM d)
SELECT device_id, seq, channel, captured_at, high_water,
       (epoch_us(high_water) - epoch_us(captured_at)) / 1e6 AS lateness_seconds
FROM h WHERE (epoch_us(high_water) - epoch_us(captured_at)) / 1e6 > 60
