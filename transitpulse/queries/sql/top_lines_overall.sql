WITH hourly AS (
    SELECT *, row_number() OVER (PARTITION BY source, hour_start ORDER BY n DESC, line) <= 10 AS in_top
    FROM (SELECT source, hour_start, line, count(*) AS n FROM ($records) WHERE line <> '' GROUP BY ALL)
),
overall AS (
    SELECT source, line, sum(n)::BIGINT AS events_count, count(*) FILTER (in_top) AS hours_in_top,
           coalesce(sum(n) FILTER (in_top), 0)::BIGINT AS published_count
    FROM hourly GROUP BY ALL
)
SELECT source, (row_number() OVER (PARTITION BY source ORDER BY events_count DESC, line))::INTEGER AS line_rank,
       line, events_count, events_count / sum(events_count) OVER (PARTITION BY source) AS share,
       hours_in_top, published_count
FROM overall
QUALIFY line_rank <= 10
