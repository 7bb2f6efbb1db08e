WITH lines AS ($lines)
SELECT dt, hr, line, count(*) AS events_count
FROM lines
WHERE line <> '' AND hour_start >= (SELECT max(hour_start) FROM lines) - INTERVAL 23 HOUR
GROUP BY ALL
