-- Alerts of the sales product's quality report, as logged by a governed read.
WITH sales AS (
  SELECT CASE WHEN regexp_matches(regexp_replace(date, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d')::DATE END AS date,
         product_id, amount, customer_id, 'sales' AS domain, TIMESTAMP '2024-02-01 00:00:00' AS timestamp
  FROM purchases),
metrics AS (
  SELECT 'sales' AS product_name, 'total_records' AS metric, count(*)::DOUBLE AS value FROM sales
  UNION ALL SELECT 'sales', col || '_completeness', value FROM
    (UNPIVOT (SELECT count(COLUMNS(*)) / count(*) FROM sales) ON COLUMNS(*) INTO NAME col VALUE value)
  UNION ALL SELECT 'sales', col || '_uniqueness', value FROM
    (UNPIVOT (SELECT (count(DISTINCT COLUMNS(*)) + (count(*) > count(COLUMNS(*)))::INT) / count(*) FROM sales)
     ON COLUMNS(*) INTO NAME col VALUE value)
  UNION ALL SELECT 'sales', 'amount_negative_values', count_if(amount < 0) / count(*) FROM sales)
SELECT m.product_name, m.metric, m.value, r.key AS rule_key, r.threshold
FROM metrics m JOIN alert_rules r ON contains(m.metric, r.key) AND m.value < r.threshold AND NOT isnan(m.value)
