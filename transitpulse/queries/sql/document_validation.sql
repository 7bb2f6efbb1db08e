WITH docs AS ($documents),
counted AS (
    SELECT path, count(*) AS found, count(*) FILTER (coalesce(line, '') = '') AS lineless FROM ($entries) GROUP BY path
),
typed AS (
    SELECT *, [kind FOR kind IN [json_type(doc, '$.Siri.ServiceDelivery.VehicleMonitoringDelivery'),
                                 json_type(doc, '$.Siri.ServiceDelivery.StopMonitoringDelivery'),
                                 json_type(doc, '$.Siri.ServiceDelivery.EstimatedTimetableDelivery')]
               IF kind <> 'NULL'] AS kinds
    FROM docs
)
SELECT path,
       CASE WHEN content = '' THEN 'empty' WHEN NOT json_valid(content) THEN 'malformed'
            WHEN json_type(doc, '$.Siri.ServiceDelivery') IS DISTINCT FROM 'OBJECT' THEN 'no_root'
            WHEN len(kinds) = 0 THEN 'no_branch' WHEN list_distinct(kinds) <> ['ARRAY'] THEN 'wrong_type'
            ELSE 'ok' END AS verdict,
       strlen(content) AS content_bytes,
       CASE WHEN verdict = 'ok' THEN coalesce(found, 0) END AS entries,
       CASE WHEN verdict = 'ok' THEN coalesce(lineless, 0) END AS entries_without_line
FROM typed LEFT JOIN counted USING (path)
