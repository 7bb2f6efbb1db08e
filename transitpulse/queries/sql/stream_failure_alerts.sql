WITH numbered AS (
    SELECT *, count(*) FILTER (ok) OVER (PARTITION BY source ORDER BY polled_at DESC, poll_id DESC) AS successes_left
    FROM ($polls)
)
SELECT source, first(poll_id ORDER BY polled_at, poll_id) AS first_poll_id, min(polled_at) AS started_at,
       first(outcome ORDER BY polled_at, poll_id) AS first_outcome, list(polled_at ORDER BY polled_at)[3] AS raised_at,
       count(*) FILTER (NOT ok) AS failed_polls, max(polled_at) FILTER (ok) AS cleared_at
FROM numbered
GROUP BY source, successes_left
HAVING failed_polls >= 3
