SELECT source, dt, hr, 'next_departures_global' AS feed, count(*) AS files_count, sum(length)::BIGINT AS total_bytes,
       hour_start,
       format('pt_analytics_hourly,dt={},feed={},hr={},source={} files_count={}i,total_bytes={}i {}', dt, feed, hr,
              regexp_replace(source, $escaped), files_count, total_bytes, epoch(hour_start)::BIGINT) AS point
FROM ($files)
GROUP BY source, dt, hr, hour_start
ORDER BY hour_start DESC, source
