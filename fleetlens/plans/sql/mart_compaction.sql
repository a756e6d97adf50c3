-- Live documents of both collections: last event not a delete, last inserted content.
WITH e AS (SELECT DISTINCT * FROM mart_changes),
g AS (
    SELECT coll, "documentKey" AS document_id,
           arg_max("operationType", ("clusterTime", "clusterInc", "wallTime", _id)) AS last_op,
           max(("clusterTime", "clusterInc", "wallTime", _id)) AS last_key,
           arg_max(fullDocument, ("clusterTime", "clusterInc", "wallTime", _id))
               FILTER (WHERE "operationType" IN ('insert', 'replace')) AS document
    FROM e GROUP BY coll, "documentKey")
SELECT coll, document_id, document, last_key[3] AS last_change
FROM g WHERE last_op <> 'delete'
