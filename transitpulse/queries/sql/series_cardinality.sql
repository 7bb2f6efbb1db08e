WITH sent AS (
    SELECT measurement, received_at::DATE AS day, [source, feed, dt, hr, line, mode] AS series,
           [source, feed, line, mode] AS lean, min(day) OVER (PARTITION BY measurement, series) AS first_day
    FROM ($writes)
),
days AS (
    SELECT measurement, day, count(*) AS writes, count(DISTINCT series) AS active_series,
           count(DISTINCT series) FILTER (day = first_day) AS new_series, count(DISTINCT lean) AS lean_series
    FROM sent GROUP BY ALL
)
SELECT * EXCLUDE (lean_series), (sum(new_series) OVER (PARTITION BY measurement ORDER BY day))::BIGINT AS total_series,
       lean_series
FROM days
