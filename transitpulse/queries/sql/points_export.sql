WITH sent AS ($writes)
SELECT measurement, point_time, count(*)::INTEGER AS field_count,
       concat(regexp_replace(measurement, '([, ])', '\\\1', 'g'),
              array_to_string([',' || tag[1] || '=' || regexp_replace(tag[2], $escaped)
                               FOR tag IN [['dt', dt], ['feed', feed], ['hr', hr], ['line', line], ['mode', mode],
                                           ['source', source]]
                               IF tag[2] <> ''], ''),
              ' ', string_agg(regexp_replace(field_name, $escaped) || '=' || field_value || 'i', ','
                              ORDER BY field_name),
              ' ', epoch(date_trunc('second', point_time))::BIGINT) AS point
FROM ($winning_writes)
GROUP BY measurement, source, feed, dt, hr, line, mode, point_time
