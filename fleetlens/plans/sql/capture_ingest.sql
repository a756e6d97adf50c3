-- Valid capture rows, each (device_id, seq) once, text untouched.
SELECT DISTINCT device_id, seq, captured_at, channel, line
FROM device_lines
WHERE device_id IS NOT NULL AND seq IS NOT NULL AND captured_at IS NOT NULL
  AND channel IN ('top', 'cpuinfo', 'battery', 'logcat', 'packages') AND line IS NOT NULL
