-- Every log line split into layout, stamp, pid, tid, priority, tag and message.
WITH d AS (SELECT DISTINCT device_id, seq, line FROM device_lines WHERE channel = 'logcat'),
m AS (
    SELECT device_id, seq,
           coalesce(regexp_matches(line, '(?s)^(\d{2}-\d{2}) (\d{2}:\d{2}:\d{2}\.\d{3})(?:\s+(\d+)\s+(\d+)\s+|\s+)([VDIWEF]) ([^:]*): (.*)$'), false) AS ok,
           regexp_extract(line, '(?s)^(\d{2}-\d{2}) (\d{2}:\d{2}:\d{2}\.\d{3})(?:\s+(\d+)\s+(\d+)\s+|\s+)([VDIWEF]) ([^:]*): (.*)$',
                          ['dt', 'tm', 'pid', 'tid', 'pr', 'tag', 'msg']) AS g
    FROM d)
SELECT device_id, seq,
       CASE WHEN ok AND g.pid <> '' THEN 'wide' WHEN ok THEN 'compact' ELSE 'none' END AS layout,
       CASE WHEN ok THEN g.dt END AS date, CASE WHEN ok THEN g.tm END AS time,
       CASE WHEN ok AND g.pid <> '' THEN TRY_CAST(g.pid AS BIGINT) END AS pid,
       CASE WHEN ok AND g.pid <> '' THEN TRY_CAST(g.tid AS BIGINT) END AS tid,
       CASE WHEN ok THEN g.pr END AS priority, CASE WHEN ok THEN g.tag END AS tag,
       CASE WHEN ok THEN g.msg END AS message
FROM m
