WITH records AS ($records)
SELECT dt, hr, mode, count(*) AS events_count FROM ($mode_events) GROUP BY ALL
