WITH bad AS (
    SELECT line_ref, hour_start, count(*) AS n, avg(delay) AS mean
    FROM (SELECT DISTINCT * FROM ($reports)) WHERE line_ref <> '' AND delay IS NOT NULL
    GROUP BY ALL HAVING n >= 5 AND mean > 300
),
spells AS (
    SELECT *, hour_start - to_hours(row_number() OVER (PARTITION BY line_ref ORDER BY hour_start)) AS spell FROM bad
)
SELECT line_ref, min(hour_start) AS first_hour, max(hour_start) AS last_hour, count(*) AS bad_hours,
       sum(n)::BIGINT AS reports, max(mean) AS peak_avg_delay_s
FROM spells
GROUP BY line_ref, spell
HAVING count(*) >= 2
