-- The sales topic without replayed copies of a record.
SELECT DISTINCT topic, "partition", "offset", timestamp FROM (SELECT * REPLACE (timezone('UTC', timestamp) AS timestamp) FROM topic_records) topic_records WHERE topic = 'sales'
