-- Records of either topic whose payload is NULL, empty or invalid for its topic.
WITH r AS (SELECT topic, partition, "offset", timestamp, decode(value) AS p FROM (SELECT * REPLACE (timezone('UTC', timestamp) AS timestamp) FROM topic_records) topic_records
           WHERE topic IN ('sales', 'customers')),
v AS (
  SELECT *,
         CASE WHEN json_valid(p) AND json_type(p) = 'OBJECT' THEN
              coalesce(json_type(p, '$.event_id') = 'NULL' OR (json_type(p, '$.event_id') IN ('BIGINT', 'UBIGINT') AND try_cast(json_extract(p, '$.event_id') AS BIGINT) IS NOT NULL), true)
          AND coalesce(json_type(p, '$.customer_id') IN ('VARCHAR', 'NULL'), true)
          AND CASE WHEN topic = 'sales' THEN
                   coalesce(json_type(p, '$.product_id') IN ('VARCHAR', 'NULL'), true)
               AND coalesce(json_type(p, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true)
              ELSE coalesce(json_type(p, '$.action') IN ('VARCHAR', 'NULL'), true)
               AND coalesce(json_type(p, '$.tier') IN ('VARCHAR', 'NULL'), true) END
         ELSE false END AS ok
  FROM r)
SELECT topic, partition, "offset", timestamp, p AS payload FROM v WHERE NOT coalesce(ok, false)
