SELECT *, CASE WHEN branch = 'ETD' THEN entry ELSE json_extract(entry, '$.MonitoredVehicleJourney') END AS j,
       $journey_members
FROM (
    SELECT * EXCLUDE (items), unnest(items) AS entry, generate_subscripts(items, 1)::INTEGER AS entry_no
    FROM (
        SELECT * REPLACE ([item FOR item IN items IF json_type(item) = 'OBJECT'] AS items)
        FROM (
            SELECT path, source, dt, hr, hour_start, 'VMD' AS branch,
                   json_extract(doc, '$.Siri.ServiceDelivery.VehicleMonitoringDelivery[*].VehicleActivity[*]') AS items
            FROM docs
            UNION ALL
            SELECT path, source, dt, hr, hour_start, 'SMD',
                   json_extract(doc, '$.Siri.ServiceDelivery.StopMonitoringDelivery[*].MonitoredStopVisit[*]')
            FROM docs
            UNION ALL
            SELECT path, source, dt, hr, hour_start, 'ETD',
                   json_extract(doc, '$.Siri.ServiceDelivery.EstimatedTimetableDelivery[*]'
                                     || '.EstimatedJourneyVersionFrame[*].EstimatedVehicleJourney[*]')
            FROM docs
        )
    )
)
