-- Every error-log record from the earliest offset, decoded as a JSON string.
SELECT coalesce(decode(key), 'default') AS device_id, "partition", "offset" AS seq,
       "timestamp" AS ingested_at,
       CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'VARCHAR'
            THEN json_extract_string(decode(value), '$') END AS line
FROM topic_messages WHERE topic = 'Android_Error_Log'
