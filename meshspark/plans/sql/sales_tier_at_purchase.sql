-- Valid sales with the newest tier that their customer had up to then.
WITH r AS (SELECT DISTINCT topic, partition, "offset", decode(value) AS p, timezone('UTC', timestamp) AS timestamp FROM topic_records),
v AS (
  SELECT * FROM r WHERE CASE WHEN json_valid(p) AND json_type(p) = 'OBJECT' THEN
              coalesce(json_type(p, '$.event_id') = 'NULL' OR (json_type(p, '$.event_id') IN ('BIGINT', 'UBIGINT') AND try_cast(json_extract(p, '$.event_id') AS BIGINT) IS NOT NULL), true)
          AND coalesce(json_type(p, '$.customer_id') IN ('VARCHAR', 'NULL'), true)
          AND CASE topic WHEN 'sales' THEN
                coalesce(json_type(p, '$.product_id') IN ('VARCHAR', 'NULL'), true)
                AND coalesce(json_type(p, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true)
              ELSE coalesce(json_type(p, '$.action') IN ('VARCHAR', 'NULL'), true)
                AND coalesce(json_type(p, '$.tier') IN ('VARCHAR', 'NULL'), true) END
         ELSE false END),
s AS (SELECT partition, "offset", json_extract(p, '$.event_id')::BIGINT AS event_id, json_extract_string(p, '$.customer_id') AS customer_id,
             json_extract_string(p, '$.product_id') AS product_id, json_extract(p, '$.amount')::DOUBLE AS amount, timestamp
      FROM v WHERE topic = 'sales'),
t AS (SELECT json_extract_string(p, '$.customer_id') AS customer_id, timestamp AS tier_timestamp, max(json_extract_string(p, '$.tier')) AS tier
      FROM v WHERE topic = 'customers' AND json_extract_string(p, '$.tier') IS NOT NULL GROUP BY ALL)
SELECT s.*, t.tier, t.tier_timestamp FROM s ASOF LEFT JOIN t ON s.customer_id = t.customer_id AND s.timestamp >= t.tier_timestamp
