SELECT line_ref, aimed::DATE AS day, count(*) AS calls, count(*) FILTER (is_cancelled) AS cancelled,
       count(*) FILTER (NOT is_cancelled AND expected IS NULL) AS no_estimate,
       count(*) FILTER (ran < -60) AS early, count(*) FILTER (ran > 300) AS late,
       count(*) FILTER (ran BETWEEN -60 AND 300) AS on_time, avg((ran BETWEEN -60 AND 300)::INTEGER) AS on_time_share,
       avg(ran) AS avg_delay_s, quantile_cont(ran, 0.95) AS p95_delay_s
FROM (SELECT *, CASE WHEN NOT is_cancelled THEN delay END AS ran FROM ($final_reports))
WHERE line_ref <> '' AND aimed IS NOT NULL
GROUP BY ALL
