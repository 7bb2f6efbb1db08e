SELECT *, count(*) OVER field AS writes
FROM sent
WINDOW field AS (PARTITION BY measurement, source, feed, dt, hr, line, mode, point_time, field_name)
QUALIFY row_number() OVER (field ORDER BY received_at DESC, write_id DESC) = 1
