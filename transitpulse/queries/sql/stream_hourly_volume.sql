SELECT source, date_trunc('hour', ingest_time) AS hour_start, count(*) AS files_count,
       sum(payload_bytes)::BIGINT AS total_bytes
FROM (
    SELECT * FROM ($summaries) WHERE is_valid
    QUALIFY row_number() OVER (
        PARTITION BY hdfs_path ORDER BY sent_at DESC, topic DESC, kafka_partition DESC, kafka_offset DESC) = 1
)
GROUP BY ALL
