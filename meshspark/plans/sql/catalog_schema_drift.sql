-- Columns on one side only: in the declared schema, or in the newest report.
WITH e AS (SELECT * FROM data_products QUALIFY row_number() OVER (PARTITION BY name ORDER BY entry_seq) = 1),
l AS (SELECT product_name AS name, metric, timestamp FROM metric_log
      QUALIFY timestamp = max(timestamp) OVER (PARTITION BY product_name)),
p AS (SELECT e.name, e.entry_seq, e.schema, max(timestamp) AS report_timestamp FROM e JOIN l USING (name) GROUP BY ALL),
s AS (SELECT name, unnest(string_split(schema, ', ')) AS part FROM p),
declared AS (SELECT DISTINCT name, split_part(part, ':', 1) AS c FROM s WHERE contains(part, ':')),
delivered AS (SELECT DISTINCT name, regexp_extract(metric, '(?s)^(.*)_completeness$', 1) AS c FROM l
              WHERE suffix(metric, '_completeness')),
d AS (
  (SELECT name, c, 'missing' AS status FROM (FROM declared EXCEPT FROM delivered))
  UNION ALL
  (SELECT name, c, 'undeclared' FROM (FROM delivered EXCEPT FROM declared) WHERE c NOT IN ('domain', 'timestamp')))
SELECT name, entry_seq, c AS "column", status, report_timestamp FROM d JOIN p USING (name)
