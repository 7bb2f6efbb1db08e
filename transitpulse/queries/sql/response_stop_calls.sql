WITH listed AS (
    SELECT *, CASE branch WHEN 'SMD' THEN [json_extract(j, '$.MonitoredCall')]
                          WHEN 'ETD' THEN json_extract(j, '$.EstimatedCalls.EstimatedCall[*]') END AS calls,
           CASE WHEN json_type(j, '$.DirectionRef.value') = 'VARCHAR' THEN j ->> '$.DirectionRef.value' END AS direction
    FROM ($response_entries)
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY response_id ORDER BY branch_no, entry_no, call_no) - 1 AS place
    FROM (SELECT * EXCLUDE (calls), unnest(calls) AS c, generate_subscripts(calls, 1) AS call_no FROM listed)
    WHERE json_type(c) = 'OBJECT'
)
SELECT response_id * 16777216 + place AS report_id, $response_origin,
       line AS line_ref, direction AS direction_ref, journey AS journey_ref,
       CASE WHEN json_type(c, '$.Order') IN ('BIGINT', 'UBIGINT') THEN try_cast(c ->> '$.Order' AS INTEGER)
       END AS stop_order,
       CASE WHEN json_type(c, '$.StopPointRef.value') = 'VARCHAR' THEN c ->> '$.StopPointRef.value' END AS stop_ref,
       $call_times,
       CASE WHEN json_type(c, '$.DepartureStatus') = 'VARCHAR' THEN c ->> '$.DepartureStatus' END AS departure_status
FROM placed JOIN feed_responses USING (response_id)
