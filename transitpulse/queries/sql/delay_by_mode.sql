WITH stated AS (
    SELECT journey AS journey_ref, last(first_mode ORDER BY polled_at, record_id) AS stated_mode
    FROM (SELECT *, [m FOR m IN modes IF m <> ''][1] AS first_mode FROM ($records))
    WHERE first_mode IS NOT NULL GROUP BY journey
)
SELECT aimed::DATE AS day, coalesce(stated_mode, 'UNKNOWN') AS mode, count(*) AS calls,
       count(DISTINCT journey_ref) AS journeys, avg(delay) AS avg_delay_s, quantile_cont(delay, 0.95) AS p95_delay_s
FROM ($final_reports) LEFT JOIN stated USING (journey_ref)
WHERE delay IS NOT NULL AND NOT is_cancelled
GROUP BY ALL
