WITH marked AS (
    SELECT journey, polled_at,
           polled_at > lag(polled_at) OVER (PARTITION BY journey ORDER BY polled_at) + INTERVAL 600 SECOND AS breaks
    FROM (SELECT DISTINCT * FROM ($records) WHERE journey <> '')
),
numbered AS (SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY journey ORDER BY polled_at) AS spell FROM marked)
SELECT journey, min(polled_at) AS first_seen, max(polled_at) AS last_seen, count(*) AS record_count
FROM numbered
GROUP BY journey, spell
