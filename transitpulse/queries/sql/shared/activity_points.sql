SELECT source, dt, hour(hour_start)::VARCHAR AS hr, kind, name, n AS journeys_count,
       format('pt_line_hourly,dt={},feed=next_departures_global,hr={},{}={},source={} journeys_count={}i {}',
              dt, hr, kind, regexp_replace(name, $escaped), regexp_replace(source, $escaped), n,
              epoch(hour_start)::BIGINT) AS point
FROM (
    SELECT source, dt, hour_start, 'line' AS kind, line AS name, count(*) AS n
    FROM records WHERE line <> '' GROUP BY ALL
    UNION ALL
    SELECT source, dt, hour_start, 'mode', mode, count(*) FROM ($mode_events) GROUP BY ALL
)
QUALIFY row_number() OVER (PARTITION BY source, hour_start, kind ORDER BY n DESC, name) <= 10 OR kind = 'mode'
