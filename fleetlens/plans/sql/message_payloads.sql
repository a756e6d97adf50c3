-- Topic records as text payloads with device, order and ingest time.
SELECT topic, coalesce(decode(key), 'default') AS device_id, "partition",
       "offset" AS seq, "timestamp" AS ingested_at, decode(value) AS payload
FROM topic_messages
