-- Published error lines: E and F lines naming a package of their device, as JSON strings.
WITH pk AS (
    SELECT DISTINCT device_id,
           unnest(regexp_extract_all(line, 'package:([A-Za-z0-9_.\-]+)', 1)) AS package
    FROM device_lines WHERE channel = 'packages'),
e AS (
    SELECT DISTINCT device_id, seq, line FROM device_lines
    WHERE channel = 'logcat'
      AND regexp_extract(line, '^\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}\s+(?:\d+\s+\d+\s+)?([VDIWEF]) ',
                         1) IN ('E', 'F'))
SELECT device_id, seq, to_json(line || chr(10)) AS payload FROM e
WHERE EXISTS (SELECT 1 FROM pk WHERE pk.device_id = e.device_id AND contains(e.line, pk.package))
