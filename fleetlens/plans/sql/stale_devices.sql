-- Devices whose newest resource record is more than six hours older than the fleet's.
WITH r AS (SELECT decode(key) AS device_id, max("timestamp") AS last_seen FROM topic_messages
           WHERE topic = 'Android_System_Resource' AND key IS NOT NULL GROUP BY 1),
f AS (SELECT max(last_seen) AS fleet_last FROM r)
SELECT device_id, last_seen,
       CAST(floor((epoch_us(fleet_last) - epoch_us(last_seen)) / 1e6) AS BIGINT) AS lag_seconds
FROM r, f WHERE epoch_us(fleet_last) - epoch_us(last_seen) > CAST(6 * 3600 AS BIGINT) * 1000000
