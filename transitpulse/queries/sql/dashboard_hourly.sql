WITH records AS ($records),
files AS (SELECT source, hour_start, count(*) AS files, sum(length)::BIGINT AS bytes FROM ($files) GROUP BY ALL),
counted AS (SELECT source, hour_start, count(*) AS events FROM records GROUP BY ALL),
top_lines AS (
    SELECT source, hour_start, first(line ORDER BY n DESC, line) AS top_line
    FROM (SELECT source, hour_start, line, count(*) AS n FROM records WHERE line <> '' GROUP BY ALL) GROUP BY ALL
),
top_modes AS (
    SELECT source, hour_start, first(mode ORDER BY n DESC, mode) AS top_mode
    FROM (SELECT source, hour_start, mode, count(*) AS n FROM ($mode_events) GROUP BY ALL) GROUP BY ALL
),
delays AS (
    SELECT source, hour_start, avg(delay) AS avg_delay_s, quantile_cont(delay, 0.95) AS p95_delay_s
    FROM ($reports) GROUP BY ALL
)
SELECT source, hour_start, coalesce(files, 0) AS files_count, coalesce(bytes, 0) AS total_bytes,
       coalesce(events, 0) AS events_count, top_line, top_mode, avg_delay_s, p95_delay_s
FROM files
FULL JOIN counted USING (source, hour_start) FULL JOIN delays USING (source, hour_start)
LEFT JOIN top_lines USING (source, hour_start) LEFT JOIN top_modes USING (source, hour_start)
