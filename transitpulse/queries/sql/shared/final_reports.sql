SELECT * FROM ($reports)
WHERE journey_ref <> '' AND stop_order IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY journey_ref, stop_order ORDER BY polled_at DESC, report_id DESC) = 1
