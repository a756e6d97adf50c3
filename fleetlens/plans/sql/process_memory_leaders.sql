-- Top 50 process names by mean memory share.
WITH d AS (SELECT DISTINCT * FROM process_samples WHERE name IS NOT NULL AND mem_pct IS NOT NULL),
s AS (SELECT name, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT device_id) AS BIGINT) AS devices,
             avg(CAST(mem_pct AS DECIMAL(20,1))) AS mean, avg(mem_pct) AS avg_mem, max(mem_pct) AS max_mem FROM d GROUP BY name),
r AS (SELECT *, row_number() OVER (ORDER BY mean DESC, name) AS rk FROM s)
SELECT CAST(rk AS INTEGER) AS rank, name, rows, devices, avg_mem, max_mem FROM r WHERE rk <= 50
