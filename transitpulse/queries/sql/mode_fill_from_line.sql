WITH records AS (
    SELECT DISTINCT record_id, line, [m FOR m IN modes IF m NOT IN ('', 'UNKNOWN')][1] AS own FROM ($records)
),
lines AS (
    SELECT line, first(own ORDER BY n DESC, own) AS usual
    FROM (SELECT line, own, count(*) AS n FROM records WHERE line <> '' AND own IS NOT NULL GROUP BY ALL) GROUP BY line
)
SELECT record_id, line, coalesce(own, usual, 'UNKNOWN') AS mode,
       CASE WHEN own IS NOT NULL THEN 'record' WHEN usual IS NOT NULL THEN 'line' ELSE 'none' END AS origin
FROM records LEFT JOIN lines USING (line)
