-- Holds for a store that accepts every point.
SELECT measurement, point_time::DATE AS day, count(*) AS points, count(*) AS confirmed, 0::BIGINT AS pending
FROM (SELECT DISTINCT measurement, source, feed, dt, hr, line, mode, point_time FROM ($writes))
GROUP BY measurement, day
