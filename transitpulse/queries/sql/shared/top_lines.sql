SELECT dt, hr, (row_number() OVER (PARTITION BY dt, hr ORDER BY events_count DESC, line))::INTEGER AS line_rank,
       line, events_count
FROM (SELECT dt, hr, line, count(*) AS events_count FROM ($records) WHERE line <> '' GROUP BY ALL)
QUALIFY line_rank <= 10
