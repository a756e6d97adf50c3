-- Sessions of error lines per device separated by at least five quiet minutes.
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
g AS (SELECT *, lag(captured_at) OVER (PARTITION BY device_id ORDER BY captured_at, seq) AS prev FROM f),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(captured_at) - epoch_us(prev) >= 300000000
                         THEN 1 ELSE 0 END)
                    OVER (PARTITION BY device_id ORDER BY captured_at, seq
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no FROM g)
SELECT device_id, min(captured_at) AS start_at, max(captured_at) AS end_at,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE priority = 'F') AS BIGINT) AS fatal,
       CAST(count(DISTINCT tag) AS BIGINT) AS distinct_tags
FROM s GROUP BY device_id, session_no
