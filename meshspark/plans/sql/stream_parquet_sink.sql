-- The sales topic landed as text value, record time and domain tag.
SELECT decode(value) AS value, timestamp, 'sales' AS domain FROM (SELECT * REPLACE (timezone('UTC', timestamp) AS timestamp) FROM topic_records) topic_records WHERE topic = 'sales'
