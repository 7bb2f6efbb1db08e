SELECT topic, kafka_partition, lag(kafka_offset) OVER offsets + 1 AS first_missing, kafka_offset - 1 AS last_missing,
       kafka_offset - first_missing AS missing_count,
       timezone('UTC', lag(sent_at) OVER offsets) AS sent_before, timezone('UTC', sent_at) AS sent_after
FROM (SELECT DISTINCT topic, kafka_partition, kafka_offset, sent_at FROM summary_messages)
WINDOW offsets AS (PARTITION BY topic, kafka_partition ORDER BY kafka_offset)
QUALIFY missing_count > 0
