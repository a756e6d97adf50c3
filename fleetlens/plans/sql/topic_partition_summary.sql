-- Per topic partition: counts, offsets, unkeyed and null values, time span, devices.
SELECT topic, "partition", CAST(count(*) AS BIGINT) AS records,
       min("offset") AS min_offset, max("offset") AS max_offset,
       CAST(count(*) FILTER (WHERE key IS NULL) AS BIGINT) AS unkeyed,
       CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS null_values,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts,
       CAST(count(DISTINCT key) AS BIGINT) AS devices
FROM topic_messages GROUP BY topic, "partition"
