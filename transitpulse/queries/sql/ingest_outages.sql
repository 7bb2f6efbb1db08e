WITH polls AS ($polls),
gaps AS (
    SELECT source, lag(polled_at) OVER (PARTITION BY source ORDER BY polled_at) AS gap_start, polled_at AS gap_end,
           (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_s
    FROM (SELECT DISTINCT source, polled_at FROM polls WHERE ok)
    QUALIFY gap_s > 360
)
SELECT gaps.*, count(poll_id) AS failed_polls, CASE WHEN count(poll_id) = 0 THEN 'stopped' ELSE 'failing' END AS cause
FROM gaps LEFT JOIN polls ON polls.source = gaps.source AND polled_at > gap_start AND polled_at < gap_end
GROUP BY ALL
