SELECT path, source, strftime(polled_at, '%Y-%m-%dT%H:%M:%S+00:00') AS ingest_time_utc, length AS payload_bytes,
       json_object('source', source, 'feed', 'next_departures_global', 'ingest_time_utc', ingest_time_utc,
                   'payload_bytes', length, 'hdfs_path', path, 'url', 'estimated-timetable?LineRef=ALL')::VARCHAR AS summary
FROM (
    SELECT *, try_strptime(regexp_extract(path, '/feed_(\d{8}T\d{6})Z\.json$', 1), '%Y%m%dT%H%M%S') AS polled_at FROM ($files)
)
WHERE polled_at IS NOT NULL AND path NOT IN (SELECT hdfs_path FROM ($summaries) WHERE is_valid)
