SELECT dt, hr, count(*) AS reports, count(delay) AS with_delay, avg(delay) AS avg_delay_s,
       quantile_cont(delay, 0.95) AS p95_delay_s
FROM ($reports)
GROUP BY ALL
