-- CPU total text before the first '%', and its value when a plain decimal number.
WITH d AS (
    SELECT DISTINCT device_id, seq,
           regexp_replace(split_part(line, '%', 1), '^\s+|\s+$', '', 'g') AS cpu_usage
    FROM device_lines
    WHERE channel = 'cpuinfo' AND contains(line, 'TOTAL'))
SELECT device_id, seq, cpu_usage,
       CASE WHEN regexp_matches(cpu_usage, '^-?\d+(\.\d+)?$')
            THEN CAST(cpu_usage AS DOUBLE) END AS cpu_pct
FROM d
