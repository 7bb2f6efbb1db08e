SELECT measurement, coalesce(source, '') AS source, coalesce(feed, '') AS feed, coalesce(dt, '') AS dt,
       coalesce(hr, '') AS hr, coalesce(line, '') AS line, coalesce(mode, '') AS mode,
       point_time IS NOT NULL AS timed, timezone('UTC', coalesce(point_time, received_at)) AS point_time,
       field_name, field_value, write_id, timezone('UTC', received_at) AS received_at
FROM point_writes
