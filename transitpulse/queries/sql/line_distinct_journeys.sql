SELECT dt, hr, line, count(*) AS events_count, count(DISTINCT nullif(journey, '')) AS distinct_journeys
FROM ($lines)
WHERE hour_start IS NOT NULL AND line <> ''
GROUP BY ALL
