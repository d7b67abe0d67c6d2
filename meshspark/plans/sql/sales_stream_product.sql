-- Valid sales records, each once, as typed rows of the sales domain.
WITH r AS (SELECT DISTINCT partition, "offset", decode(value) AS p, timezone('UTC', timestamp) AS timestamp FROM topic_records WHERE topic = 'sales'),
v AS (
  SELECT * FROM r WHERE CASE WHEN json_valid(p) AND json_type(p) = 'OBJECT' THEN
              coalesce(json_type(p, '$.event_id') = 'NULL' OR (json_type(p, '$.event_id') IN ('BIGINT', 'UBIGINT') AND try_cast(json_extract(p, '$.event_id') AS BIGINT) IS NOT NULL), true)
          AND coalesce(json_type(p, '$.customer_id') IN ('VARCHAR', 'NULL'), true)
          AND coalesce(json_type(p, '$.product_id') IN ('VARCHAR', 'NULL'), true)
          AND coalesce(json_type(p, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true)
         ELSE false END)
SELECT json_extract(p, '$.event_id')::BIGINT AS event_id, json_extract_string(p, '$.customer_id') AS customer_id,
       json_extract_string(p, '$.product_id') AS product_id, json_extract(p, '$.amount')::DOUBLE AS amount,
       timestamp, 'sales' AS domain
FROM v
