WITH files AS ($files),
clock AS (
    SELECT source, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM files GROUP BY source
),
counted AS (
    SELECT source, hour_start, count(path) AS files_count, count(*) FILTER (length = 0) AS empty_files
    FROM clock LEFT JOIN files USING (source, hour_start) GROUP BY ALL
)
SELECT *, greatest(30 - (files_count - empty_files), 0) AS missing_files,
       max(CASE WHEN files_count > 0 THEN hour_start END)
           OVER (PARTITION BY source ORDER BY hour_start) AS last_data_hour
FROM counted
