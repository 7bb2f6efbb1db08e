WITH counted AS (SELECT journey_ref, stop_order, count(DISTINCT report_id) AS reports FROM stop_calls GROUP BY ALL)
SELECT journey_ref, stop_order, report_id, polled_at AS ingest_time, line_ref, stop_ref, aimed AS aimed_departure,
       expected AS expected_departure, departure_status, reports
FROM ($final_reports) JOIN counted USING (journey_ref, stop_order)
