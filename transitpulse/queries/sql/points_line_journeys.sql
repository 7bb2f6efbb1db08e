SELECT source, dt, hour(hour_start)::VARCHAR AS hr,
       (row_number() OVER (PARTITION BY source, hour_start ORDER BY journeys_count DESC, line))::INTEGER AS line_rank,
       line, journeys_count,
       format('pt_line_journeys_hourly,dt={},feed=next_departures_global,hr={},line={},source={} journeys_count={}i {}',
              dt, hr, regexp_replace(line, $escaped), regexp_replace(source, $escaped), journeys_count,
              epoch(hour_start)::BIGINT) AS point
FROM (
    SELECT source, dt, hour_start, line, count(DISTINCT nullif(journey, '')) AS journeys_count
    FROM ($records) WHERE line <> '' GROUP BY ALL
)
QUALIFY line_rank <= 10
