-- Error tags by how often a fatal line of the same device follows within five minutes.
WITH d AS (SELECT DISTINCT device_id, seq, captured_at, line FROM device_lines
           WHERE channel = 'logcat' AND captured_at IS NOT NULL AND line IS NOT NULL),
l AS (
    SELECT *, regexp_extract(line, '^\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}\s+(?:\d+\s+\d+\s+)?([VDIWEF]) ', 1) AS priority,
           regexp_replace(line, '^\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}\s+(?:\d+\s+\d+\s+)?[VDIWEF] ', '') AS rest
    FROM d),
e AS (SELECT device_id, seq, captured_at, split_part(rest, ': ', 1) AS tag FROM l
      WHERE priority = 'E' AND contains(rest, ': ')),
f AS (SELECT device_id, seq, captured_at FROM l WHERE priority = 'F'),
p AS (SELECT e.tag, e.device_id, e.seq, f.seq AS fatal FROM e JOIN f ON e.device_id = f.device_id
      AND f.captured_at > e.captured_at AND f.captured_at <= e.captured_at + INTERVAL 5 MINUTE),
t AS (SELECT tag, count(*) AS errors FROM e GROUP BY tag),
n AS (SELECT tag, count(DISTINCT (device_id, seq)) AS preceding, count(DISTINCT (device_id, fatal)) AS fatals FROM p GROUP BY tag),
j AS (SELECT tag, errors, coalesce(preceding, 0) AS preceding, coalesce(fatals, 0) AS fatals FROM t LEFT JOIN n USING (tag))
SELECT tag, errors, preceding, fatals,
       (preceding / errors) / nullif((SELECT sum(preceding) / sum(errors) FROM j), 0) AS lift
FROM j
