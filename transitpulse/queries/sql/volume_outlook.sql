WITH past AS (
    SELECT source, hour_start, hour(hour_start) AS hour, isodow(hour_start) > 5 AS weekend, sum(length)::DOUBLE AS bytes
    FROM ($files) GROUP BY ALL
),
sources AS (
    SELECT source, max(max(hour_start)) OVER () AS newest, avg(bytes) AS baseline_bytes FROM past GROUP BY source
    QUALIFY max(hour_start) >= newest - INTERVAL 7 DAY
),
coming AS (
    SELECT source, baseline_bytes, newest + to_hours(step) AS hour_start, hour(hour_start) AS hour,
           isodow(hour_start) > 5 AS weekend
    FROM (SELECT *, unnest(generate_series(1, 168)) AS step FROM sources)
),
by_hour AS (SELECT source, hour, median(bytes) AS any_day FROM past GROUP BY ALL),
by_day_kind AS (SELECT source, hour, weekend, median(bytes) AS like_days FROM past GROUP BY ALL HAVING count(*) >= 3)
SELECT source, hour_start, baseline_bytes, greatest(coalesce(like_days, any_day, baseline_bytes), 0) AS predicted_bytes,
       sum(predicted_bytes) OVER (PARTITION BY source ORDER BY hour_start) AS added_bytes
FROM coming LEFT JOIN by_hour USING (source, hour) LEFT JOIN by_day_kind USING (source, hour, weekend)
