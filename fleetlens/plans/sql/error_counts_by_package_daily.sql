-- Error lines per UTC day and installed package named in them.
WITH pk AS (
    SELECT DISTINCT device_id,
           unnest(regexp_extract_all(line, 'package:([A-Za-z0-9_.\-]+)', 1)) AS package
    FROM device_lines WHERE channel = 'packages'),
e AS (
    SELECT DISTINCT device_id, seq, captured_at, line,
           regexp_extract(line, '^\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}\s+(?:\d+\s+\d+\s+)?([VDIWEF]) ',
                          1) AS priority
    FROM device_lines WHERE channel = 'logcat' AND captured_at IS NOT NULL)
SELECT CAST(timezone('UTC', e.captured_at) AS DATE) AS day, pk.package,
       CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT e.device_id) AS BIGINT) AS devices,
       CAST(count(*) FILTER (WHERE priority = 'F') AS BIGINT) AS fatal
FROM e JOIN pk ON pk.device_id = e.device_id AND contains(e.line, pk.package)
WHERE priority IN ('E', 'F')
GROUP BY 1, 2
