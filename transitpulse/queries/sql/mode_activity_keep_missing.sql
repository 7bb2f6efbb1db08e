SELECT dt, hr, coalesce(element, 'UNKNOWN') AS mode, count(*) AS events_count,
       count(*) FILTER (missing) AS missing_count
FROM (
    SELECT dt, hr, coalesce(len(modes), 0) = 0 AS missing,
           unnest(CASE WHEN missing THEN [NULL] ELSE modes END) AS element
    FROM ($records)
)
GROUP BY ALL
