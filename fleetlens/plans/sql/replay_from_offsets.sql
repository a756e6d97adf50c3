-- Every record from the first one of its partition with a timestamp of 2026-03-08 UTC or later.
WITH s AS (SELECT topic, "partition", min("offset") AS first FROM topic_messages
           WHERE "timestamp" >= TIMESTAMPTZ '2026-03-08 00:00:00+00' GROUP BY ALL)
SELECT topic, "partition", "offset" AS seq, coalesce(decode(key), 'default') AS device_id, "timestamp" AS ingested_at,
       decode(value) AS payload
FROM topic_messages JOIN s USING (topic, "partition") WHERE "offset" >= first
