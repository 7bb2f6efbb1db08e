WITH records AS ($records)
SELECT *, NULL::DOUBLE AS avg_delay_s, NULL::DOUBLE AS p95_delay_s FROM (
    SELECT source, hour_start, 'line' AS kind, line AS name, count(*) AS journeys_count
    FROM records WHERE line <> '' GROUP BY ALL
    UNION ALL
    SELECT source, hour_start, 'mode', mode, count(*) FROM ($mode_events) GROUP BY ALL
)
QUALIFY row_number() OVER (PARTITION BY source, hour_start, kind ORDER BY journeys_count DESC, name) <= 10 OR kind = 'mode'
UNION ALL
SELECT source, hour_start, 'delay', '', NULL, avg(delay), quantile_cont(delay, 0.95)
FROM ($reports) WHERE delay IS NOT NULL GROUP BY source, hour_start
