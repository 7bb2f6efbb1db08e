CASE WHEN json_type(value) IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(json_type(value))
     WHEN json_type(value) = 'VARCHAR' THEN 'string' ELSE 'number' END
