WITH sent AS (SELECT * FROM ($writes) WHERE timed)
SELECT measurement, source, feed, line, mode, field_name, point_time::DATE AS day, count(*) AS points,
       sum(field_value)::BIGINT AS total, max(field_value) AS peak,
       first(point_time ORDER BY field_value DESC, point_time) AS peak_time
FROM ($winning_writes)
GROUP BY ALL
