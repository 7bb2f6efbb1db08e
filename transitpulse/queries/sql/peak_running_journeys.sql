WITH runs AS (
    SELECT line_ref, journey_ref, min(aimed) AS starts, max(aimed) AS ends
    FROM ($final_reports) WHERE line_ref <> '' AND aimed IS NOT NULL AND NOT is_cancelled
    GROUP BY ALL HAVING starts < ends
),
at_starts AS (
    SELECT one.line_ref, one.journey_ref, one.starts, count(*) AS running
    FROM runs one JOIN runs other
        ON other.line_ref = one.line_ref AND other.starts <= one.starts AND one.starts < other.ends
    GROUP BY ALL
)
SELECT line_ref, count(*) AS journeys, max(running) AS peak_running,
       first(starts ORDER BY running DESC, starts) AS peak_at
FROM at_starts
GROUP BY line_ref
