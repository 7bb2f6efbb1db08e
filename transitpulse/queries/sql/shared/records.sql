SELECT record_id, source, timezone('UTC', ingest_time) AS polled_at, timezone('UTC', arrived_at) AS arrived_at,
       timezone('UTC', recorded_at) AS recorded_at, line_ref.value AS line, vehicle_mode AS modes,
       journey_ref.value AS journey, $ingest_hour
FROM journey_records
