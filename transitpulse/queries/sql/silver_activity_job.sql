WITH docs AS (
    SELECT *, 1 + (modification_time >= TIMESTAMPTZ '2026-03-30 22:30:00+00')::INTEGER
                + (modification_time >= TIMESTAMPTZ '2026-03-31 00:30:00+00')::INTEGER AS loaded_in
    FROM ($documents)
),
loaded AS (
    SELECT source, hour_start, line, modes, loaded_in FROM ($entries) JOIN (SELECT path, loaded_in FROM docs) USING (path)
    WHERE hour_start IS NOT NULL
),
records AS (
    SELECT * FROM loaded JOIN (SELECT DISTINCT source, hour_start, loaded_in AS run_no FROM loaded) USING (source, hour_start)
    WHERE loaded_in <= run_no
)
SELECT * FROM (
    SELECT run_no, source, hour_start, 'line' AS kind, line AS name, count(*) AS journeys_count
    FROM records WHERE line <> '' GROUP BY ALL
    UNION ALL
    SELECT run_no, source, hour_start, 'mode', mode, count(*) FROM ($mode_events) GROUP BY ALL
)
QUALIFY row_number() OVER (PARTITION BY run_no, source, hour_start, kind ORDER BY journeys_count DESC, name) <= 10
    OR kind = 'mode'
