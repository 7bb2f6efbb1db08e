WITH records AS (SELECT * FROM ($lines) WHERE hour_start IS NOT NULL)
$activity_points
