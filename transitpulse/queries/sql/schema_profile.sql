WITH RECURSIVE nodes(path, field_path, value) AS (
    SELECT path, NULL::VARCHAR, doc FROM ($documents) WHERE json_type(doc) = 'OBJECT'
    UNION ALL
    SELECT path, CASE WHEN name IS NULL THEN field_path || '[]' ELSE concat_ws('.', field_path, name) END, child
    FROM (
        SELECT path, field_path, unnest(json_keys(value)) AS name,
               unnest(json_extract(value, '$.*') || json_extract(value, '$[*]')) AS child
        FROM nodes
    )
)
SELECT field_path, $json_type AS json_type, count(*) AS occurrences, count(DISTINCT path) AS documents
FROM nodes
WHERE field_path IS NOT NULL
GROUP BY ALL
