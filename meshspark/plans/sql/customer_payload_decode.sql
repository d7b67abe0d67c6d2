-- Customer payloads decoded with strict JSON types; invalid ones kept aside.
WITH r AS (SELECT decode(value) AS p, timestamp FROM (SELECT * REPLACE (timezone('UTC', timestamp) AS timestamp) FROM topic_records) topic_records WHERE topic = 'customers'),
v AS (
  SELECT p, timestamp,
         CASE WHEN json_valid(p) AND json_type(p) = 'OBJECT' THEN
              coalesce(json_type(p, '$.event_id') = 'NULL' OR (json_type(p, '$.event_id') IN ('BIGINT', 'UBIGINT') AND try_cast(json_extract(p, '$.event_id') AS BIGINT) IS NOT NULL), true)
          AND coalesce(json_type(p, '$.customer_id') IN ('VARCHAR', 'NULL'), true)
          AND coalesce(json_type(p, '$.action') IN ('VARCHAR', 'NULL'), true)
          AND coalesce(json_type(p, '$.tier') IN ('VARCHAR', 'NULL'), true)
         ELSE false END AS ok
  FROM r)
SELECT CASE WHEN ok THEN json_extract(p, '$.event_id')::BIGINT END AS event_id,
       CASE WHEN ok THEN json_extract_string(p, '$.customer_id') END AS customer_id,
       CASE WHEN ok THEN json_extract_string(p, '$.action') END AS action,
       CASE WHEN ok THEN json_extract_string(p, '$.tier') END AS tier,
       CASE WHEN NOT ok AND p <> '' THEN p END AS corrupt_payload,
       timestamp
FROM v
