SELECT response_id, source, 'next_departures_global' AS feed,
       replace(strftime(polled_at, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS ingest_time_utc,
       strlen(content) AS payload_bytes, path AS hdfs_path, kept,
       json_object('source', source, 'feed', feed, 'ingest_time_utc', ingest_time_utc, 'payload_bytes', payload_bytes,
                   'hdfs_path', hdfs_path, 'url', 'estimated-timetable?LineRef=ALL')::VARCHAR AS summary
FROM ($responses)
WHERE ok
