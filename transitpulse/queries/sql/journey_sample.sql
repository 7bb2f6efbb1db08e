WITH docs AS ($documents)
SELECT branch, (row_number() OVER (PARTITION BY branch ORDER BY path, entry_no))::INTEGER AS sample_no,
       path, line, modes, wrapped_journey AS journey
FROM ($entries)
WHERE branch <> 'ETD'
QUALIFY sample_no <= 5
