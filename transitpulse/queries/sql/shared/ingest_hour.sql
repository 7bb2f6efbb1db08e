date_trunc('hour', timezone('UTC', ingest_time)) AS hour_start,
strftime(hour_start, '%Y-%m-%d') AS dt, strftime(hour_start, '%H') AS hr
