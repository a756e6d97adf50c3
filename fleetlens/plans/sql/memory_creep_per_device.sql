-- Mean used memory share per device and UTC day beside the mean of its daily means over the seven days before.
WITH d AS (
    SELECT DISTINCT device_id, seq, captured_at, line FROM device_lines
    WHERE channel = 'top' AND contains(line, 'Mem') AND captured_at IS NOT NULL),
m AS (
    SELECT device_id, captured_at,
           regexp_extract(line, 'Mem:\s+(\d+)K total,\s+(\d+)K used,\s+(\d+)K free', ['t', 'u', 'f']) AS g
    FROM d),
k AS (
    SELECT device_id, captured_at,
           TRY_CAST(NULLIF(g.t, '') AS BIGINT) AS total_kb, TRY_CAST(NULLIF(g.u, '') AS BIGINT) AS used_kb
    FROM m),
s AS (
    SELECT device_id, CAST(timezone('UTC', captured_at) AS DATE) AS day,
           CAST(used_kb AS DOUBLE) / NULLIF(total_kb, 0) AS share
    FROM k WHERE total_kb IS NOT NULL AND used_kb IS NOT NULL),
daily AS (
    SELECT device_id, day, CAST(count(*) AS BIGINT) AS samples, avg(share) AS mean_share
    FROM s WHERE share IS NOT NULL GROUP BY 1, 2),
p AS (
    SELECT *, avg(mean_share) OVER (PARTITION BY device_id ORDER BY day
              RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING) AS prior_mean
    FROM daily)
SELECT device_id, day, samples, mean_share, prior_mean, mean_share - prior_mean AS change FROM p
