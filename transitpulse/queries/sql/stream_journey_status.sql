SELECT journey_ref, min(polled_at) OVER journey AS first_seen, max(polled_at) OVER journey AS last_seen, line_ref,
       stop_ref AS next_stop, departure_status, delay AS delay_s, max(delay) OVER journey AS max_delay_s
FROM ($reports)
WHERE journey_ref <> '' AND stop_order IS NOT NULL
WINDOW journey AS (PARTITION BY journey_ref)
QUALIFY row_number() OVER (journey ORDER BY polled_at DESC, stop_order, report_id DESC) = 1
