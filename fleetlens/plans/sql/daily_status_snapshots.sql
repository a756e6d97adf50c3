-- For each UTC day from the feed's first to its last, each device's newest document so far.
WITH e AS (SELECT DISTINCT * FROM mart_changes),
days AS (
    SELECT unnest(generate_series(min(CAST(timezone('UTC', "wallTime") AS DATE)),
                                  max(CAST(timezone('UTC', "wallTime") AS DATE)),
                                  INTERVAL 1 DAY)) AS d
    FROM e),
c AS (
    SELECT _id, "wallTime", CAST(timezone('UTC', "wallTime") AS DATE) AS day,
           json_extract_string(fullDocument, '$.device_id') AS device_id,
           TRY_CAST(json_extract(fullDocument, '$.seq') AS BIGINT) AS seq,
           json_extract_string(fullDocument, '$.created_at') AS created_at,
           TRY_CAST(json_extract(fullDocument, '$.memory_info') AS DOUBLE[]) AS memory_info,
           json_extract_string(fullDocument, '$.cpu_usage') AS cpu_usage,
           json_extract_string(fullDocument, '$.battery_level') AS battery_level
    FROM e
    WHERE coll = 'AndroidResourceMonitoring' AND "operationType" IN ('insert', 'replace')
      AND json_valid(fullDocument)),
j AS (
    SELECT CAST(days.d AS DATE) AS as_of, c.*,
           row_number() OVER (PARTITION BY days.d, c.device_id
                              ORDER BY c.seq DESC NULLS LAST, c."wallTime" DESC, c._id DESC) AS rk
    FROM days JOIN c ON c.day <= CAST(days.d AS DATE)
    WHERE c.device_id IS NOT NULL)
SELECT as_of, device_id, seq, created_at, cpu_usage, battery_level, memory_info
FROM j WHERE rk = 1
