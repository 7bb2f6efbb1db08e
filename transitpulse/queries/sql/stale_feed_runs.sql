WITH numbered AS (
    SELECT source, path, content,
           row_number() OVER (PARTITION BY source ORDER BY split_part(path, '/', -1), path) AS n,
           n - row_number() OVER (PARTITION BY source, content ORDER BY split_part(path, '/', -1), path) AS run
    FROM ($documents) WHERE hour_start IS NOT NULL
)
SELECT source, arg_min(path, n) AS first_path, arg_max(path, n) AS last_path, count(*) AS documents,
       strlen(content) * (count(*) - 1) AS wasted_bytes
FROM numbered
GROUP BY source, content, run
HAVING count(*) > 1
