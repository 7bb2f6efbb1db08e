WITH docs AS (
    SELECT DISTINCT response_id AS path, source, NULL AS dt, NULL AS hr, NULL AS hour_start,
           CASE WHEN json_valid(body) THEN body::JSON END AS doc
    FROM feed_responses WHERE http_status < 400
)
SELECT path AS response_id, branch, list_position(['VMD', 'SMD', 'ETD'], branch) AS branch_no, entry_no,
       entry, j, line, modes, journey
FROM ($entries)
