CASE WHEN json_type(j, '$.LineRef.value') = 'VARCHAR' THEN j ->> '$.LineRef.value' END AS line,
CASE WHEN json_type(j, '$.VehicleMode') = 'ARRAY' THEN
    [CASE WHEN json_type(m) = 'VARCHAR' THEN m ->> '$' END FOR m IN json_extract(j, '$.VehicleMode[*]')]
END AS modes,
CASE WHEN json_type(j, '$.DatedVehicleJourneyRef.value') = 'VARCHAR' THEN j ->> '$.DatedVehicleJourneyRef.value'
END AS wrapped_journey,
CASE WHEN json_type(j, '$.DatedVehicleJourneyRef') = 'VARCHAR' THEN j ->> '$.DatedVehicleJourneyRef'
     ELSE wrapped_journey END AS journey
