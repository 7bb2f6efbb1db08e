WITH docs AS ($documents)
SELECT path, entry_no,
       timezone('UTC', try_cast(regexp_extract(entry ->> '$.RecordedAtTime', $iso_instant) AS TIMESTAMPTZ))
           AS recorded_at,
       line, modes, wrapped_journey AS journey,
       try_cast(json_extract(j, '$.VehicleLocation.Longitude')::VARCHAR AS DOUBLE) AS longitude,
       try_cast(json_extract(j, '$.VehicleLocation.Latitude')::VARCHAR AS DOUBLE) AS latitude
FROM ($entries)
WHERE branch = 'VMD'
