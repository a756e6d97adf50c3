-- Error-topic records per UTC day and log type, as the mart job splits them.
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day,
       coalesce(regexp_extract(decode(value), '(\d{2}-\d{2}) (\d{2}:\d{2}:\d{2}\.\d{3}) (\w+ \w+): (.+)', 3), '') AS log_type,
       CAST(count(*) AS BIGINT) AS records, CAST(count(DISTINCT key) AS BIGINT) AS devices
FROM topic_messages WHERE topic = 'Android_Error_Log' GROUP BY 1, 2
