-- Per-product sum, average and count of decoded sales amounts (undecodable rows in the NULL group).
WITH r AS (SELECT decode(value) AS p FROM (SELECT * REPLACE (timezone('UTC', timestamp) AS timestamp) FROM topic_records) topic_records WHERE topic = 'sales'),
v AS (
  SELECT p,
         CASE WHEN json_valid(p) AND json_type(p) = 'OBJECT' THEN
              coalesce(json_type(p, '$.event_id') = 'NULL' OR (json_type(p, '$.event_id') IN ('BIGINT', 'UBIGINT') AND try_cast(json_extract(p, '$.event_id') AS BIGINT) IS NOT NULL), true)
          AND coalesce(json_type(p, '$.customer_id') IN ('VARCHAR', 'NULL'), true)
          AND coalesce(json_type(p, '$.product_id') IN ('VARCHAR', 'NULL'), true)
          AND coalesce(json_type(p, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true)
         ELSE false END AS ok
  FROM r),
d AS (SELECT CASE WHEN ok THEN json_extract_string(p, '$.product_id') END AS product_id,
             CASE WHEN ok THEN json_extract(p, '$.amount')::DOUBLE END AS amount FROM v)
SELECT product_id, sum(amount) AS total_sales, avg(amount) AS avg_sales, count(*)::BIGINT AS count
FROM d GROUP BY product_id
