WITH docs AS ($documents),
listed AS (
    SELECT *, [c FOR c IN json_extract(j, '$.EstimatedCalls.EstimatedCall[*]') IF json_type(c) = 'OBJECT'] AS calls
    FROM ($entries) WHERE branch = 'ETD'
)
SELECT path, entry_no, call_no, line, journey,
       CASE WHEN json_type(c, '$.StopPointRef.value') = 'VARCHAR' THEN c ->> '$.StopPointRef.value' END AS stop_ref,
       CASE WHEN json_type(c, '$.Order') IN ('BIGINT', 'UBIGINT') THEN try_cast(c ->> '$.Order' AS INTEGER)
       END AS stop_order,
       $call_times, (epoch_us(expected_departure) - epoch_us(aimed_departure)) / 1e6 AS delay_s
FROM (
    SELECT path, entry_no, line, journey, unnest(calls) AS c, generate_subscripts(calls, 1)::INTEGER AS call_no
    FROM listed
)
