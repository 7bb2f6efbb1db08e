WITH hours AS (SELECT source, hour_start, sum(length)::BIGINT AS total_bytes FROM ($files) GROUP BY ALL),
compared AS (
    SELECT now.*, CASE WHEN count(past.source) >= 3 THEN median(past.total_bytes) END AS baseline_bytes
    FROM hours now LEFT JOIN hours past
      ON past.source = now.source AND past.hour_start < now.hour_start
     AND past.hour_start >= now.hour_start - INTERVAL 24 HOUR
    GROUP BY ALL
)
SELECT *, CASE WHEN baseline_bytes IS NULL THEN 'unknown' WHEN total_bytes < baseline_bytes / 2 THEN 'low'
               WHEN total_bytes > baseline_bytes * 2 THEN 'high' ELSE 'normal' END AS state
FROM compared
