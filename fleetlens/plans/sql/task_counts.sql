-- Task summary counts, each searched for on its own.
WITH d AS (
    SELECT DISTINCT device_id, seq, line FROM device_lines
    WHERE channel = 'top' AND contains(line, 'Tasks:'))
SELECT device_id, seq,
       TRY_CAST(NULLIF(regexp_extract(line, 'Tasks:\s*(\d+)\s*total', 1), '') AS BIGINT) AS "Tasks",
       TRY_CAST(NULLIF(regexp_extract(line, '(\d+)\s*running', 1), '') AS BIGINT) AS "Running",
       TRY_CAST(NULLIF(regexp_extract(line, '(\d+)\s*sleeping', 1), '') AS BIGINT) AS "Sleeping",
       TRY_CAST(NULLIF(regexp_extract(line, '(\d+)\s*stopped', 1), '') AS BIGINT) AS "Stopped",
       TRY_CAST(NULLIF(regexp_extract(line, '(\d+)\s*zombie', 1), '') AS BIGINT) AS "Zombie"
FROM d
