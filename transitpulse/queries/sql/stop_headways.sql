WITH gaps AS (
    SELECT line_ref, direction_ref, stop_ref, expected::DATE AS day,
           (epoch_us(expected) - epoch_us(lag(expected) OVER departures)) / 1e6 AS gap
    FROM ($final_reports)
    WHERE line_ref <> '' AND direction_ref <> '' AND stop_ref <> '' AND expected IS NOT NULL AND NOT is_cancelled
    WINDOW departures AS (PARTITION BY line_ref, direction_ref, stop_ref, expected::DATE ORDER BY expected)
)
SELECT line_ref, direction_ref, stop_ref, day, count(*) AS departures, avg(gap) AS avg_headway_s,
       max(gap) AS max_headway_s, count(*) FILTER (gap < 60) AS bunched,
       sum(gap * gap) / nullif(2 * sum(gap), 0) AS mean_wait_s
FROM gaps
GROUP BY ALL
HAVING count(*) >= 2
