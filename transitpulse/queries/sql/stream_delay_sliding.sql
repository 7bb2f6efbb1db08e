SELECT line_ref, time_bucket(INTERVAL 15 MINUTE, polled_at) - to_minutes(back) AS window_start, count(*) AS reports,
       count(*) FILTER (delay > 300) AS delayed_reports, avg(delay) AS avg_delay_s, max(delay) AS max_delay_s
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM ($reports))
WHERE line_ref <> '' AND delay IS NOT NULL
GROUP BY ALL
