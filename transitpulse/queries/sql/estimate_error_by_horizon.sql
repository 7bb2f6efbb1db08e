WITH estimated AS (
    SELECT DISTINCT * FROM ($reports) WHERE expected IS NOT NULL AND journey_ref <> '' AND stop_order IS NOT NULL
),
finals AS (
    SELECT * FROM estimated
    QUALIFY row_number() OVER (PARTITION BY journey_ref, stop_order ORDER BY polled_at DESC, report_id DESC) = 1
),
errors AS (
    SELECT e.source, (epoch_us(e.expected) - epoch_us(f.expected)) / 1e6 AS error,
           least(greatest(floor((epoch_us(e.expected) - epoch_us(e.polled_at)) / 3e8) * 5, 0), 30)::INTEGER
               AS horizon_min
    FROM estimated e JOIN finals f USING (journey_ref, stop_order)
    WHERE e.polled_at < f.polled_at AND NOT f.is_cancelled
)
SELECT source, horizon_min, count(*) AS estimates, avg(error) AS bias_s, median(abs(error)) AS median_abs_error_s,
       avg((abs(error) <= 60)::INTEGER) AS within_minute
FROM errors
GROUP BY ALL
