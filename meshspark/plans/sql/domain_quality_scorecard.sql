-- Products, reports and failures per domain and alert rule, by newest reports.
WITH e AS (SELECT name, arg_min(domain, entry_seq) AS domain FROM data_products GROUP BY name),
l AS (SELECT DISTINCT product_name, metric, value FROM metric_log
      QUALIFY timestamp = max(timestamp) OVER (PARTITION BY product_name)),
d AS (SELECT domain, count(*) AS products, count(*) FILTER (name IN (SELECT product_name FROM metric_log)) AS reported
      FROM e GROUP BY domain)
SELECT d.domain, r.key AS rule_key, r.threshold, d.products, d.reported,
       (SELECT count(DISTINCT name) FROM e JOIN l ON name = product_name
        WHERE e.domain = d.domain AND contains(metric, r.key) AND value < r.threshold AND NOT isnan(value)) AS failing,
       (SELECT count(*) FROM e JOIN l ON name = product_name
        WHERE e.domain = d.domain AND contains(metric, r.key) AND value < r.threshold AND NOT isnan(value)) AS alerts
FROM d, alert_rules r
