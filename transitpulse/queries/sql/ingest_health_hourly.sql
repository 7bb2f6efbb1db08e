SELECT source, hour_start, count(*) AS polls, count(*) FILTER (ok) AS ok_polls,
       count(*) FILTER (outcome = 'http_error') AS http_errors, count(*) FILTER (outcome = 'hdfs_error') AS hdfs_errors,
       polls - ok_polls - http_errors - hdfs_errors AS other_errors, ok_polls / polls AS success_rate,
       coalesce(sum(payload_bytes) FILTER (ok), 0)::BIGINT AS total_bytes, avg(fetch_ms) FILTER (ok) AS avg_fetch_ms,
       quantile_cont(fetch_ms, 0.95) FILTER (ok) AS p95_fetch_ms,
       quantile_cont(hdfs_ms, 0.95) FILTER (ok) AS p95_hdfs_ms
FROM ($polls)
GROUP BY source, hour_start
