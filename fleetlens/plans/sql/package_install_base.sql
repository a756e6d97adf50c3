-- Per package: devices listing it and distinct listings naming it.
WITH d AS (SELECT DISTINCT device_id, seq, line FROM device_lines WHERE channel = 'packages'),
x AS (SELECT device_id, seq, regexp_extract_all(line, 'package:([A-Za-z0-9_.\-]+)', 1) AS pk FROM d),
u AS (SELECT device_id, seq, unnest(generate_series(1, len(pk))) AS occ, unnest(pk) AS package FROM x)
SELECT package, CAST(count(DISTINCT device_id) AS BIGINT) AS devices,
       CAST(count(*) AS BIGINT) AS listings
FROM u GROUP BY package
