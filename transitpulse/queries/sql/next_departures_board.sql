WITH known AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, polled_at) + INTERVAL 15 MINUTE AS board_time
    FROM ($reports) WHERE journey_ref <> '' AND stop_order IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY journey_ref, stop_order, board_time ORDER BY polled_at DESC, report_id DESC) = 1
)
SELECT stop_ref, board_time,
       (row_number() OVER (PARTITION BY stop_ref, board_time ORDER BY expected, journey_ref, stop_order))::INTEGER
           AS slot,
       line_ref, journey_ref, expected AS expected_departure
FROM known
WHERE stop_ref <> '' AND expected >= board_time AND NOT is_cancelled
QUALIFY slot <= 3
