WITH records AS (SELECT DISTINCT *, arrived_at >= hour_start + INTERVAL 3 HOUR AS late FROM ($records))
SELECT dt, hr, mode, count(*) FILTER (NOT late) AS events_count, count(*) FILTER (late) AS late_count
FROM ($mode_events)
GROUP BY ALL
