-- Mean memory share of each app in snapshots taken under memory pressure and in others.
WITH m AS (
    SELECT DISTINCT device_id, seq, captured_at, regexp_extract(line,
               'Mem:\s+(\d+)K total,\s+(\d+)K used,\s+(\d+)K free', ['t', 'u', 'f']) AS x
    FROM device_lines WHERE channel = 'top' AND captured_at IS NOT NULL),
r AS (
    SELECT device_id, captured_at, arg_max(10 * CAST(x.u AS HUGEINT) > 9 * CAST(x.t AS HUGEINT), seq) AS pressed
    FROM m WHERE TRY_CAST(x.t AS BIGINT) > 0 GROUP BY device_id, captured_at),
p AS (SELECT DISTINCT device_id, snapshot_id, captured_at, pid, mem_pct, name FROM process_samples),
s AS (SELECT device_id, snapshot_id, min(captured_at) AS at FROM p GROUP BY device_id, snapshot_id),
j AS (SELECT s.device_id, s.snapshot_id, r.pressed FROM s ASOF JOIN r ON s.device_id = r.device_id AND s.at >= r.captured_at),
a AS (
    SELECT device_id, snapshot_id, split_part(name, ' ', 1) AS app, sum(mem_pct) AS mem_pct
    FROM p WHERE name IS NOT NULL AND isfinite(mem_pct) GROUP BY ALL)
SELECT app, count(*) FILTER (WHERE pressed) AS pressed_snapshots, count(*) FILTER (WHERE NOT pressed) AS other_snapshots,
       avg(mem_pct) FILTER (WHERE pressed) AS pressed_mem_pct, avg(mem_pct) FILTER (WHERE NOT pressed) AS other_mem_pct
FROM a JOIN j USING (device_id, snapshot_id) GROUP BY app
