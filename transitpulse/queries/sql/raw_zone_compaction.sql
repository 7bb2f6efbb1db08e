-- Holds while every hour fits one file.
SELECT dt, hr, count(DISTINCT path) AS input_files, count(*) AS line_count,
       sum(strlen(content))::BIGINT AS content_bytes, 1::BIGINT AS output_files
FROM ($lines)
WHERE hour_start IS NOT NULL
GROUP BY dt, hr
