-- Log lines encoded as JSON strings with their newline, decoded back.
WITH d AS (SELECT DISTINCT device_id, seq, line FROM device_lines
           WHERE channel = 'logcat' AND line IS NOT NULL),
p AS (SELECT device_id, seq, line, to_json(line || chr(10)) AS payload FROM d)
SELECT device_id, seq, payload, json_extract_string(payload, '$') AS decoded,
       json_extract_string(payload, '$') = line || chr(10) AS round_trip
FROM p
