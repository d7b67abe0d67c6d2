-- Responses that give no product rows, with the reason.
SELECT * FROM (
  SELECT request_id, endpoint, status,
         CASE WHEN status <> 200 THEN 'status'
              WHEN body IS NULL OR body = '' THEN 'empty'
              WHEN NOT CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                            THEN coalesce(json_type(body, '$.records') = 'ARRAY', false) ELSE false END
                   THEN 'unparseable' END AS reason
  FROM api_responses)
WHERE reason IS NOT NULL
