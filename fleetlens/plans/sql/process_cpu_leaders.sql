-- Top 50 process names by mean CPU share.
WITH d AS (SELECT DISTINCT * FROM process_samples WHERE name IS NOT NULL AND cpu_pct IS NOT NULL),
s AS (SELECT name, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT device_id) AS BIGINT) AS devices,
             avg(CAST(cpu_pct AS DECIMAL(20,1))) AS mean, avg(cpu_pct) AS avg_cpu, max(cpu_pct) AS max_cpu FROM d GROUP BY name),
r AS (SELECT *, row_number() OVER (ORDER BY mean DESC, name) AS rk FROM s)
SELECT CAST(rk AS INTEGER) AS rank, name, rows, devices, avg_cpu, max_cpu FROM r WHERE rk <= 50
