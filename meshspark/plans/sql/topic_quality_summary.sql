-- Row count and shares of each topic's records, with the number of rules each one breaks.
WITH t AS (SELECT topic, decode(value) AS v, timestamp FROM topic_records WHERE topic IN ('sales', 'customers')),
m AS (
  SELECT topic, unnest([
    {'metric': 'total_records', 'value': count(*)::DOUBLE},
    {'metric': 'value_completeness', 'value': count(v) / count(*)},
    {'metric': 'timestamp_completeness', 'value': count(timestamp) / count(*)},
    {'metric': 'topic_completeness', 'value': 1.0},
    {'metric': 'value_empty_strings', 'value': count(*) FILTER (v = '') / count(*)},
    {'metric': 'topic_empty_strings', 'value': 0.0}]) AS m
  FROM t GROUP BY topic)
SELECT topic AS product_name, m.metric AS metric, m.value AS value,
       (SELECT count(*) FROM alert_rules r WHERE contains(m.metric, r.key) AND r.threshold > m.value)::BIGINT AS alerts
FROM m
