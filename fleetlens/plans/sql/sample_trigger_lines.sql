-- Trigger lines: distinct `top` rows containing 'Mem', with surrounding whitespace removed.
SELECT DISTINCT device_id, seq, captured_at,
       regexp_replace(line, '^\s+|\s+$', '', 'g') AS line
FROM device_lines
WHERE channel = 'top' AND contains(line, 'Mem')
