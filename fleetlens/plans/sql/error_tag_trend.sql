-- Error lines per log tag and UTC day beside the tag's mean daily lines over the seven days before.
WITH e AS (
    SELECT DISTINCT device_id, seq, captured_at, line,
           regexp_extract(line, '^\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}\s+(?:\d+\s+\d+\s+)?([VDIWEF]) ',
                          1) AS priority
    FROM device_lines WHERE channel = 'logcat' AND captured_at IS NOT NULL),
f AS (
    SELECT *, CASE WHEN regexp_matches(line, '(?s)^\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}\s+(?:\d+\s+\d+\s+)?[VDIWEF] (.*?): (.*)$')
                   THEN regexp_extract(line, '(?s)^\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}\s+(?:\d+\s+\d+\s+)?[VDIWEF] (.*?): (.*)$', 1)
              END AS tag
    FROM e WHERE priority IN ('E', 'F')),
d AS (
    SELECT tag, CAST(timezone('UTC', captured_at) AS DATE) AS day, CAST(count(*) AS BIGINT) AS lines,
           CAST(count(DISTINCT device_id) AS BIGINT) AS devices
    FROM f WHERE tag IS NOT NULL GROUP BY 1, 2),
p AS (
    SELECT *, CAST(coalesce(sum(lines) OVER (PARTITION BY tag ORDER BY day
                   RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING), 0) AS DOUBLE) / 7
              AS prior_mean
    FROM d)
SELECT tag, day, lines, devices, prior_mean, lines / nullif(prior_mean, 0) AS ratio FROM p
