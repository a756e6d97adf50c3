-- Resource records that fail validation, with the first reason that applies.
WITH r AS (
    SELECT "partition", "offset" AS seq, coalesce(decode(key), 'default') AS device_id,
           decode(value) AS payload
    FROM topic_messages WHERE topic = 'Android_System_Resource'),
o AS (SELECT *, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
                     THEN payload END AS doc FROM r),
c AS (
    SELECT *,
        CASE
          WHEN payload IS NULL THEN 'null_value'
          WHEN doc IS NULL THEN 'bad_json'
          WHEN json_type(doc, '$.created_at') IS NULL OR json_type(doc, '$.memory_info') IS NULL
            OR json_type(doc, '$.cpu_usage') IS NULL OR json_type(doc, '$.battery_level') IS NULL
            THEN 'missing_field'
          WHEN NOT (json_type(doc, '$.memory_info') = 'NULL'
                    OR (json_type(doc, '$.memory_info') = 'OBJECT'
                        AND coalesce(json_type(doc, '$.memory_info.Total') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT'), false)
                        AND coalesce(json_type(doc, '$.memory_info.Used') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT'), false)
                        AND coalesce(json_type(doc, '$.memory_info.Free') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT'), false)))
            THEN 'bad_memory'
          WHEN NOT ((json_type(doc, '$.cpu_usage') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
                     OR (json_type(doc, '$.cpu_usage') = 'VARCHAR'
                         AND regexp_matches(json_extract_string(doc, '$.cpu_usage'), '^-?\d+(\.\d+)?$')))
                    AND (json_type(doc, '$.battery_level') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
                     OR (json_type(doc, '$.battery_level') = 'VARCHAR'
                         AND regexp_matches(json_extract_string(doc, '$.battery_level'), '^-?\d+(\.\d+)?$'))))
            THEN 'bad_number'
        END AS reason
    FROM o)
SELECT "partition", seq, device_id, reason, payload FROM c WHERE reason IS NOT NULL
