SELECT dt, hr, line, count(*) AS events_count FROM ($records) WHERE line <> '' GROUP BY ALL
