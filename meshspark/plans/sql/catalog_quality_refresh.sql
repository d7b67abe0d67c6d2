-- Every catalog entry with the metrics of its name's newest report.
WITH top AS (SELECT product_name, max(timestamp) AS timestamp FROM metric_log GROUP BY product_name),
m AS (
  SELECT product_name, timestamp, metric,
         floor(min(value) FILTER (isfinite(value)) * 1000000 + 0.5)::HUGEINT AS v
  FROM metric_log JOIN top USING (product_name, timestamp) GROUP BY ALL),
r AS (
  SELECT product_name, timestamp,
         coalesce(list({'key': metric, 'value': CASE WHEN v < 0 THEN '-' ELSE '' END || (abs(v) // 1000000)::VARCHAR
           || '.' || lpad((abs(v) % 1000000)::VARCHAR, 6, '0')} ORDER BY metric) FILTER (v IS NOT NULL), []) AS metrics
  FROM m GROUP BY product_name, timestamp)
SELECT entry_seq, name, domain, CASE WHEN r.timestamp IS NULL THEN quality_metrics ELSE r.metrics END AS quality_metrics,
       r.timestamp AS report_timestamp
FROM data_products LEFT JOIN r ON r.product_name = name
