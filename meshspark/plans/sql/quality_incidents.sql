-- Unbroken runs of reports below a rule's threshold, and the good report that ended each.
WITH t AS (
  SELECT product_name, metric, timestamp, min(value) AS value FROM metric_log
  WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY ALL),
j AS (SELECT t.*, r.key AS rule_key, r.threshold, value < r.threshold AS bad
      FROM t JOIN alert_rules r ON contains(t.metric, r.key)),
n AS (
  SELECT *, row_number() OVER w - row_number() OVER (PARTITION BY product_name, metric, rule_key, bad ORDER BY timestamp) AS run,
         min(CASE WHEN NOT bad THEN timestamp END)
           OVER (PARTITION BY product_name, metric, rule_key ORDER BY timestamp ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_good
  FROM j WINDOW w AS (PARTITION BY product_name, metric, rule_key ORDER BY timestamp))
SELECT product_name, metric, rule_key, threshold, min(timestamp) AS opened_at, max(timestamp) AS last_bad_at,
       min(next_good) AS recovered_at, count(*)::BIGINT AS bad_reports, min(value) AS lowest_value
FROM n WHERE bad GROUP BY product_name, metric, rule_key, threshold, run
