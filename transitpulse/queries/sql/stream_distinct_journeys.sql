SELECT dt, hr, line, count(DISTINCT journey) AS distinct_journeys
FROM ($records)
WHERE line <> '' AND journey <> ''
GROUP BY ALL
