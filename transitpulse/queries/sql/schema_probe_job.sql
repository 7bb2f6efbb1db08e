WITH docs AS ($documents),
found AS ($entries),
branches(branch, member) AS (
    VALUES ('VMD', 'VehicleMonitoringDelivery'), ('SMD', 'StopMonitoringDelivery'),
           ('ETD', 'EstimatedTimetableDelivery')
)
SELECT branch,
       (SELECT count(*) FROM docs) AS documents,
       (SELECT count(*) FROM docs WHERE json_type(doc) = 'OBJECT') AS readable,
       (SELECT count(*) FROM docs WHERE json_type(doc, '$.Siri.ServiceDelivery.' || member) <> 'NULL') AS present,
       (SELECT count(*) FROM found WHERE found.branch = branches.branch) AS entries
FROM branches
