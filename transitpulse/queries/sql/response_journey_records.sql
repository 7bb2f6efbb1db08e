SELECT response_id * 16777216 + place AS record_id, $response_origin,
       timezone('UTC', try_cast(regexp_extract(entry ->> '$.RecordedAtTime', $iso_instant) AS TIMESTAMPTZ))
           AS recorded_at,
       {'value': line} AS line_ref, modes AS vehicle_mode, {'value': journey} AS journey_ref,
       CASE WHEN json_type(j, '$.OperatorRef.value') = 'VARCHAR' THEN j ->> '$.OperatorRef.value' END AS operator_ref,
       CASE WHEN json_type(j, '$.DestinationName[0].value') = 'VARCHAR' THEN j ->> '$.DestinationName[0].value'
       END AS destination_name,
       CASE WHEN json_type(j, '$.JourneyNote[0].value') = 'VARCHAR' THEN j ->> '$.JourneyNote[0].value'
       END AS journey_note
FROM (
    SELECT *, row_number() OVER (PARTITION BY response_id ORDER BY branch_no, entry_no) - 1 AS place
    FROM ($response_entries)
)
JOIN feed_responses USING (response_id)
