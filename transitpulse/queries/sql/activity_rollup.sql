WITH records AS (SELECT *, line AS own_line FROM ($records) WHERE line <> ''),
levels AS (
    SELECT 'hour' AS level, dt, hr, '' AS line, own_line, journey FROM records
    UNION ALL SELECT 'day', dt, '', '', own_line, journey FROM records
    UNION ALL SELECT 'line_day', dt, '', line, own_line, journey FROM records
    UNION ALL SELECT 'line', '', '', line, own_line, journey FROM records
    UNION ALL SELECT 'total', '', '', '', own_line, journey FROM records
)
SELECT level, dt, hr, line, count(*) AS events_count, count(DISTINCT own_line) AS distinct_lines,
       count(DISTINCT nullif(journey, '')) AS distinct_journeys
FROM levels
GROUP BY ALL
