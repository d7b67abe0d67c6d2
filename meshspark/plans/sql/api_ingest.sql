-- Product rows from the records of every usable status-200 response.
WITH ok AS (
  SELECT request_id, endpoint, body FROM api_responses
  WHERE status = 200 AND CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                              THEN coalesce(json_type(body, '$.records') = 'ARRAY', false) ELSE false END),
e AS (SELECT request_id, endpoint, unnest(json_extract(body, '$.records[*]')) AS r FROM ok)
SELECT request_id, endpoint,
       CASE WHEN json_type(r, '$.product_id') = 'VARCHAR' THEN json_extract_string(r, '$.product_id') END AS product_id,
       CASE WHEN json_type(r, '$.name') = 'VARCHAR' THEN json_extract_string(r, '$.name') END AS name,
       CASE WHEN json_type(r, '$.category') = 'VARCHAR' THEN json_extract_string(r, '$.category') END AS category,
       CASE WHEN json_type(r, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN json_extract(r, '$.price')::DOUBLE END AS price
FROM e WHERE json_type(r) = 'OBJECT'
