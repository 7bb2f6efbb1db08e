WITH docs AS (SELECT *, try_cast(content AS JSON) AS doc FROM ($responses) WHERE kept),
records AS ($entries),
calls AS (
    SELECT source, hour_start, json_extract(j, '$.MonitoredCall') AS c FROM records WHERE branch = 'SMD'
    UNION ALL
    SELECT source, hour_start, unnest(json_extract(j, '$.EstimatedCalls.EstimatedCall[*]'))
    FROM records WHERE branch = 'ETD'
),
delays AS (
    SELECT source, hour_start, (epoch_us(expected_departure) - epoch_us(aimed_departure)) / 1e6 AS delay
    FROM (SELECT source, hour_start, $call_times FROM calls)
    WHERE delay IS NOT NULL
),
line_counts AS (SELECT source, hour_start, line, count(*) AS n FROM records WHERE line <> '' GROUP BY ALL)
SELECT source, hour_start, 'files' AS panel, '' AS name, count(*)::DOUBLE AS amount FROM docs GROUP BY ALL
UNION ALL SELECT source, hour_start, 'bytes', '', sum(strlen(content))::DOUBLE FROM docs GROUP BY ALL
UNION ALL SELECT source, hour_start, 'mode', mode, count(*) FROM ($mode_events) GROUP BY ALL
UNION ALL SELECT source, hour_start, 'avg_delay', '', avg(delay) FROM delays GROUP BY ALL
UNION ALL SELECT source, hour_start, 'p95_delay', '', quantile_cont(delay, 0.95) FROM delays GROUP BY ALL
UNION ALL SELECT source, hour_start, 'top_line', line, n FROM line_counts
          QUALIFY row_number() OVER (PARTITION BY source, hour_start ORDER BY n DESC, line) <= 10
