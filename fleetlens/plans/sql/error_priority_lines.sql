-- Log lines of priority E or F in either layout.
WITH d AS (
    SELECT DISTINCT device_id, seq, captured_at, line,
           regexp_extract(line, '^\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}\s+(?:\d+\s+\d+\s+)?([VDIWEF]) ',
                          1) AS priority
    FROM device_lines WHERE channel = 'logcat')
SELECT device_id, seq, captured_at, priority, line FROM d WHERE priority IN ('E', 'F')
