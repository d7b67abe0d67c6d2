-- Distinct logged metrics below a matching alert rule.
SELECT l.product_name, l.timestamp, l.metric, l.value, r.key AS rule_key, r.threshold
FROM (SELECT DISTINCT product_name, timestamp, metric, value FROM metric_log) l
JOIN alert_rules r ON contains(l.metric, r.key) AND l.value < r.threshold AND NOT isnan(l.value)
