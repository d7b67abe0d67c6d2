-- The sales topic as text value, record time and topic tag.
SELECT decode(value) AS value, timestamp, 'sales' AS topic FROM (SELECT * REPLACE (timezone('UTC', timestamp) AS timestamp) FROM topic_records) topic_records WHERE topic = 'sales'
