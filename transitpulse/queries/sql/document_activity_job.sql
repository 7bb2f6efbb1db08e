WITH docs AS ($documents),
records AS (SELECT * FROM ($entries) WHERE hour_start IS NOT NULL)
$activity_points
