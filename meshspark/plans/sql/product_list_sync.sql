-- Listed products without an API record, and the newest record of every other id.
WITH ok AS (
  SELECT request_id, fetched_at, json_extract(body, '$.records[*]') AS records FROM api_responses
  WHERE status = 200 AND CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                              THEN coalesce(json_type(body, '$.records') = 'ARRAY', false) ELSE false END),
e AS (SELECT request_id, fetched_at, unnest(records) AS r, generate_subscripts(records, 1) AS i FROM ok),
p AS (
  SELECT CASE WHEN json_type(r, '$.product_id') = 'VARCHAR' THEN json_extract_string(r, '$.product_id') END AS product_id,
         CASE WHEN json_type(r, '$.name') = 'VARCHAR' THEN json_extract_string(r, '$.name') END AS name,
         CASE WHEN json_type(r, '$.category') = 'VARCHAR' THEN json_extract_string(r, '$.category') END AS category,
         CASE WHEN json_type(r, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(r, '$.price')::DOUBLE END AS price,
         fetched_at, request_id, i
  FROM e WHERE json_type(r) = 'OBJECT'),
newest AS (
  SELECT product_id, name, category, price FROM p WHERE product_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY fetched_at DESC, request_id DESC, i DESC) = 1)
SELECT product_id, name, category, price FROM products
WHERE NOT EXISTS (SELECT 1 FROM newest n WHERE n.product_id = products.product_id)
UNION ALL SELECT * FROM newest
