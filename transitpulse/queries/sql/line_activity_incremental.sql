SELECT dt, hr, line, count(DISTINCT record_id) AS events_count,
       count(DISTINCT nullif(journey, '')) AS distinct_journeys,
       min(run) AS first_run, max(run) AS last_run
FROM (
    SELECT *, CASE WHEN arrived_at < TIMESTAMP '2026-03-30 22:30:00' THEN 1
                   WHEN arrived_at < TIMESTAMP '2026-03-31 00:30:00' THEN 2 ELSE 3 END AS run
    FROM ($records)
)
WHERE line <> ''
GROUP BY ALL
