-- Insert events of both collections after 2026-03-01 00:00 UTC, one per token.
SELECT DISTINCT _id AS token, "clusterTime" AS cluster_t, "clusterInc" AS cluster_i,
       "documentKey" AS document_id, coll, db, "wallTime" AS wall_time,
       fullDocument AS full_document
FROM mart_changes
WHERE "operationType" = 'insert' AND "wallTime" > TIMESTAMPTZ '2026-03-01 00:00:00+00'
