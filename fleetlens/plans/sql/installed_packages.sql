-- Every package name after 'package:' on a packages line, numbered within the line.
WITH d AS (SELECT DISTINCT device_id, seq, line FROM device_lines WHERE channel = 'packages'),
x AS (SELECT device_id, seq, regexp_extract_all(line, 'package:([A-Za-z0-9_.\-]+)', 1) AS pk
      FROM d),
u AS (SELECT device_id, seq, unnest(generate_series(1, len(pk))) AS occurrence,
             unnest(pk) AS package FROM x)
SELECT device_id, seq, CAST(occurrence AS INTEGER) AS occurrence, package FROM u
