-- CPU probe lines with 'TOTAL' and battery probe lines with 'level'.
SELECT DISTINCT device_id, seq, captured_at, channel, line
FROM device_lines
WHERE (channel = 'cpuinfo' AND contains(line, 'TOTAL'))
   OR (channel = 'battery' AND contains(line, 'level'))
