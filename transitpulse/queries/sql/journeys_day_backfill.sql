WITH records AS ($records),
stored AS (
    SELECT * FROM records WHERE dt <> '2026-03-30'
    UNION ALL SELECT DISTINCT * FROM records WHERE dt = '2026-03-30' AND line <> ''
)
SELECT dt, hr, count(*) AS stored_rows, count(DISTINCT record_id) AS distinct_records,
       count(*) FILTER (coalesce(line, '') = '') AS without_line, dt = '2026-03-30' AS backfilled
FROM stored
GROUP BY dt, hr
