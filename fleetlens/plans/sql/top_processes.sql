-- The 20 busiest processes of each snapshot.
WITH d AS (SELECT DISTINCT * FROM process_samples),
r AS (SELECT *, row_number() OVER (PARTITION BY device_id, snapshot_id
                                   ORDER BY cpu_pct DESC NULLS LAST, pid) AS rk FROM d)
SELECT device_id, snapshot_id, pid, CAST(rk AS INTEGER) AS rank, cpu_pct, mem_pct, name
FROM r WHERE rk <= 20
