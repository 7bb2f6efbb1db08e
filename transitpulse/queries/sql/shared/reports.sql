SELECT report_id, source, timezone('UTC', ingest_time) AS polled_at, line_ref, direction_ref, journey_ref, stop_order,
       stop_ref, timezone('UTC', aimed_departure) AS aimed, timezone('UTC', expected_departure) AS expected,
       departure_status, departure_status IS NOT DISTINCT FROM 'cancelled' AS is_cancelled,
       (epoch_us(expected_departure) - epoch_us(aimed_departure)) / 1e6 AS delay, $ingest_hour
FROM stop_calls
