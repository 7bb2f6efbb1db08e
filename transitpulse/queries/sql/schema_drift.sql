WITH records AS (SELECT source, dt, j FROM ($lines) WHERE hour_start IS NOT NULL AND json_type(j) = 'OBJECT'),
shown AS (
    SELECT source, dt, member, $json_type AS json_type, count(*) AS n
    FROM (SELECT source, dt, unnest(json_keys(j)) AS member, unnest(json_extract(j, '$.*')) AS value FROM records)
    WHERE json_type(value) <> 'NULL' GROUP BY ALL
),
days AS (
    SELECT source, dt, lag(dt) OVER (PARTITION BY source ORDER BY dt) AS previous_dt
    FROM (SELECT DISTINCT source, dt FROM records) QUALIFY previous_dt IS NOT NULL
)
SELECT days.source, days.dt, member, json_type, previous_dt,
       CASE WHEN min(shown.dt) = days.dt THEN 'added' ELSE 'removed' END AS drift, min(n) AS record_count
FROM days JOIN shown ON shown.source = days.source AND shown.dt IN (days.dt, previous_dt)
GROUP BY days.source, days.dt, member, json_type, previous_dt
HAVING count(*) = 1
