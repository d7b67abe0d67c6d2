-- One message per report: sorted alert lines joined by line feeds.
WITH a AS (
  SELECT l.product_name, l.timestamp, l.metric, l.value, r.threshold
  FROM (SELECT DISTINCT product_name, timestamp, metric, value FROM metric_log) l
  JOIN alert_rules r ON contains(l.metric, r.key) AND l.value < r.threshold AND NOT isnan(l.value)),
f AS (
  SELECT product_name, timestamp, metric,
         floor(value * 1000000 + 0.5)::HUGEINT AS v, floor(threshold * 1000000 + 0.5)::HUGEINT AS t
  FROM a),
lines AS (
  SELECT product_name, timestamp,
         'Alert: ' || metric || ' = ' || CASE WHEN v < 0 THEN '-' ELSE '' END
           || (abs(v) // 1000000)::VARCHAR || '.' || lpad((abs(v) % 1000000)::VARCHAR, 6, '0')
           || ' is below threshold ' || CASE WHEN t < 0 THEN '-' ELSE '' END
           || (abs(t) // 1000000)::VARCHAR || '.' || lpad((abs(t) % 1000000)::VARCHAR, 6, '0') AS line
  FROM f)
SELECT product_name, timestamp, count(*)::BIGINT AS alert_count,
       string_agg(line, chr(10) ORDER BY line) AS message
FROM lines GROUP BY product_name, timestamp
