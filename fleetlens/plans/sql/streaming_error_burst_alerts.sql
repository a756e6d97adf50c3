-- Devices with at least 20 error lines in one ten-minute (epoch-aligned) window.
WITH e AS (
    SELECT DISTINCT device_id, seq, captured_at,
           regexp_extract(line, '^\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}\s+(?:\d+\s+\d+\s+)?([VDIWEF]) ',
                          1) AS priority
    FROM device_lines WHERE channel = 'logcat' AND captured_at IS NOT NULL)
SELECT device_id,
       make_timestamp(CAST(floor(epoch_us(captured_at) / 600000000) AS BIGINT) * 600000000) AS window_start,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE priority = 'F') AS BIGINT) AS fatal
FROM e WHERE priority IN ('E', 'F')
GROUP BY 1, 2 HAVING count(*) >= 20
