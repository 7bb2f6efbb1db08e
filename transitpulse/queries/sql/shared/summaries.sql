SELECT topic, kafka_partition, kafka_offset, sent_at,
       CASE WHEN json_type(m, '$.source') = 'VARCHAR' THEN m ->> '$.source' END AS source,
       CASE WHEN json_type(m, '$.feed') = 'VARCHAR' THEN m ->> '$.feed' END AS feed,
       timezone('UTC', try_cast(regexp_extract(m ->> '$.ingest_time_utc', $iso_instant) AS TIMESTAMPTZ)) AS ingest_time,
       CASE WHEN json_type(m, '$.payload_bytes') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(m ->> '$.payload_bytes' AS BIGINT) END AS payload_bytes,
       CASE WHEN json_type(m, '$.hdfs_path') = 'VARCHAR' THEN m ->> '$.hdfs_path' END AS hdfs_path,
       CASE WHEN json_type(m, '$.url') = 'VARCHAR' THEN m ->> '$.url' END AS url,
       source IS NOT NULL AND hdfs_path IS NOT NULL AND payload_bytes IS NOT NULL AND ingest_time IS NOT NULL
           AS is_valid
FROM (SELECT DISTINCT *, CASE WHEN json_valid(message) THEN message::JSON END AS m FROM summary_messages)
