-- Values over three standard deviations from all values of their series up to then.
WITH l AS (SELECT DISTINCT product_name, timestamp, metric, value FROM metric_log WHERE isfinite(value)),
h AS (
  SELECT a.product_name, a.timestamp, a.metric, a.value, count(*) AS history_size, avg(b.value) AS history_mean,
         CASE WHEN min(b.value) < max(b.value) THEN stddev_samp(b.value) END AS s
  FROM l a JOIN l b ON a.product_name = b.product_name AND a.metric = b.metric AND b.timestamp <= a.timestamp
  GROUP BY a.product_name, a.timestamp, a.metric, a.value)
SELECT * EXCLUDE (s), (value - history_mean) / s AS zscore FROM h WHERE s > 0 AND abs((value - history_mean) / s) > 3
