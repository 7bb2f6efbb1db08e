WITH docs AS ($documents)
SELECT path, entry_no,
       CASE WHEN json_type(entry, '$.MonitoringRef.value') = 'VARCHAR'
           THEN entry ->> '$.MonitoringRef.value' END AS stop_ref,
       line, modes, wrapped_journey AS journey, $call_times
FROM (SELECT *, json_extract(j, '$.MonitoredCall') AS c FROM ($entries) WHERE branch = 'SMD')
