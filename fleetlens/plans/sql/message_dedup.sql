-- Records that are not resends (at most 10 s after the previous copy), with resend counts.
WITH w AS (
    SELECT *, lag("timestamp") OVER (PARTITION BY topic, key, value
                                     ORDER BY "timestamp", "partition", "offset") AS prev
    FROM topic_messages),
k AS (SELECT *, coalesce(epoch_us("timestamp") - epoch_us(prev) <= 10000000, false) AS resend FROM w),
n AS (SELECT *, sum(CASE WHEN resend THEN 0 ELSE 1 END)
                    OVER (PARTITION BY topic, key, value ORDER BY "timestamp", "partition", "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS kept_no FROM k)
SELECT topic, max("partition") FILTER (WHERE NOT resend) AS "partition",
       max("offset") FILTER (WHERE NOT resend) AS "offset",
       max("timestamp") FILTER (WHERE NOT resend) AS "timestamp",
       decode(any_value(value)) AS value,
       CAST(count(*) FILTER (WHERE resend) AS BIGINT) AS resent
FROM n GROUP BY topic, key, value, kept_no
