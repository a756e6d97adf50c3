-- Gaps between a device's consecutive resource samples longer than three times its median
-- interval (the lower median: the middle value, or the smaller of the two middle values).
WITH s AS (
    SELECT DISTINCT device_id, seq, captured_at FROM device_lines
    WHERE channel = 'top' AND contains(line, 'Mem') AND captured_at IS NOT NULL),
g AS (
    SELECT device_id, lag(seq) OVER w AS prev_seq, seq, lag(captured_at) OVER w AS gap_start,
           captured_at AS gap_end,
           (epoch_us(captured_at) - epoch_us(lag(captured_at) OVER w)) / 1000000.0 AS gap_seconds
    FROM s WINDOW w AS (PARTITION BY device_id ORDER BY captured_at, seq)),
m AS (
    SELECT device_id, quantile_disc(gap_seconds, 0.5) AS median_seconds
    FROM g WHERE prev_seq IS NOT NULL GROUP BY device_id)
SELECT g.device_id, g.prev_seq, g.seq, g.gap_start, g.gap_end, g.gap_seconds, m.median_seconds,
       g.gap_seconds / nullif(m.median_seconds, 0) AS ratio
FROM g JOIN m USING (device_id)
WHERE g.prev_seq IS NOT NULL AND g.gap_seconds > 3 * m.median_seconds
