WITH records AS ($records)
SELECT source, dt, hr, mode, count(*) AS events_count,
       format('pt_mode_hourly,dt={},hr={},mode={},source={} events_count={}i', dt, hr,
              regexp_replace(mode, $escaped), regexp_replace(source, $escaped), count(*)) AS point
FROM ($mode_events)
GROUP BY source, dt, hr, mode
