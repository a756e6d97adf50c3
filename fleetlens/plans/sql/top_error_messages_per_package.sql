-- Per package, the five most frequent digit-masked error messages naming it.
WITH pk AS (
    SELECT DISTINCT device_id,
           unnest(regexp_extract_all(line, 'package:([A-Za-z0-9_.\-]+)', 1)) AS package
    FROM device_lines WHERE channel = 'packages'),
e AS (
    SELECT DISTINCT device_id, seq, line,
           regexp_extract(line, '^\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}\s+(?:\d+\s+\d+\s+)?([VDIWEF]) ',
                          1) AS priority
    FROM device_lines WHERE channel = 'logcat'),
m AS (
    SELECT pk.package,
           regexp_replace(regexp_extract(e.line,
               '(?s)^\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}\s+(?:\d+\s+\d+\s+)?[VDIWEF] (.*?): (.*)$', 2),
               '[0-9]+', '#', 'g') AS message,
           regexp_matches(e.line,
               '(?s)^\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}\s+(?:\d+\s+\d+\s+)?[VDIWEF] (.*?): (.*)$') AS ok
    FROM e JOIN pk ON pk.device_id = e.device_id AND contains(e.line, pk.package)
    WHERE priority IN ('E', 'F')),
c AS (SELECT package, message, count(*) AS lines FROM m WHERE ok GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY package ORDER BY lines DESC, message) AS rk FROM c)
SELECT package, CAST(rk AS INTEGER) AS rank, message, CAST(lines AS BIGINT) AS lines
FROM r WHERE rk <= 5
