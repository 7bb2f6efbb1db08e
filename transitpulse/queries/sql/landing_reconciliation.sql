WITH announced AS (
    SELECT hdfs_path AS path, count(*) AS n,
           last(payload_bytes ORDER BY sent_at, topic, kafka_partition, kafka_offset) AS announced_bytes
    FROM ($summaries) WHERE is_valid GROUP BY ALL
)
SELECT path, length AS file_bytes, coalesce(n, 0) AS messages, announced_bytes,
       CASE WHEN length IS NULL THEN 'no_file' WHEN n IS NULL THEN 'no_summary'
            WHEN length <> announced_bytes THEN 'size_differs' ELSE 'matched' END AS status
FROM ($files) FULL JOIN announced USING (path)
