-- Valid sales payloads as typed rows.
WITH r AS (SELECT decode(value) AS p, timestamp FROM (SELECT * REPLACE (timezone('UTC', timestamp) AS timestamp) FROM topic_records) topic_records WHERE topic = 'sales'),
v AS (
  SELECT p, timestamp,
         CASE WHEN json_valid(p) AND json_type(p) = 'OBJECT' THEN
              coalesce(json_type(p, '$.event_id') = 'NULL' OR (json_type(p, '$.event_id') IN ('BIGINT', 'UBIGINT') AND try_cast(json_extract(p, '$.event_id') AS BIGINT) IS NOT NULL), true)
          AND coalesce(json_type(p, '$.customer_id') IN ('VARCHAR', 'NULL'), true)
          AND coalesce(json_type(p, '$.product_id') IN ('VARCHAR', 'NULL'), true)
          AND coalesce(json_type(p, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true)
         ELSE false END AS ok
  FROM r)
SELECT json_extract(p, '$.event_id')::BIGINT AS event_id, json_extract_string(p, '$.customer_id') AS customer_id,
       json_extract_string(p, '$.product_id') AS product_id, json_extract(p, '$.amount')::DOUBLE AS amount,
       timestamp
FROM v WHERE ok
