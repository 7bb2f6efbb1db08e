WITH kept AS (
    SELECT * FROM ($reports) WHERE journey_ref <> '' AND stop_order IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY journey_ref, stop_order, polled_at ORDER BY report_id DESC) = 1
),
marked AS (
    SELECT *, row_number() OVER polls = 1 OR expected IS DISTINCT FROM lag(expected) OVER polls
              OR departure_status IS DISTINCT FROM lag(departure_status) OVER polls AS changed
    FROM kept WINDOW polls AS (PARTITION BY journey_ref, stop_order ORDER BY polled_at)
),
numbered AS (
    SELECT *, (count(*) FILTER (changed) OVER (PARTITION BY journey_ref, stop_order ORDER BY polled_at))::INTEGER
               AS version_no
    FROM marked
),
versions AS (
    SELECT journey_ref, stop_order, version_no, expected AS expected_departure, departure_status,
           min(polled_at) AS valid_from, count(*) AS polls
    FROM numbered GROUP BY ALL
)
SELECT * EXCLUDE (polls),
       lead(valid_from) OVER (PARTITION BY journey_ref, stop_order ORDER BY version_no) AS valid_to, polls
FROM versions
