SELECT path, line_no,
       CASE WHEN hour_start IS NULL THEN 'bad_path'
            WHEN regexp_full_match(content, '[ \t]*') THEN 'blank'
            WHEN NOT json_valid(content) THEN 'malformed'
            WHEN json_type(j) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
            WHEN json_type(j, '$.Siri') <> 'NULL' THEN 'nested'
            WHEN json_type(j, '$.LineRef') NOT IN ('OBJECT', 'NULL')
              OR json_type(j, '$.LineRef.value') NOT IN ('VARCHAR', 'NULL')
              OR json_type(j, '$.VehicleMode') NOT IN ('ARRAY', 'NULL')
              OR NOT list_has_all(['VARCHAR', 'NULL'], json_type(j, '$.VehicleMode[*]')) THEN 'wrong_type'
            WHEN coalesce(line, '') = '' THEN 'no_line'
            ELSE 'ok' END AS verdict,
       CASE WHEN verdict = 'ok' THEN line END AS line
FROM ($lines)
