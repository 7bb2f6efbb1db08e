WITH calls AS (
    SELECT * FROM ($final_reports) WHERE line_ref <> '' AND stop_ref <> '' AND delay IS NOT NULL AND NOT is_cancelled
)
SELECT a.line_ref, a.stop_ref AS from_stop, b.stop_ref AS to_stop, count(*) AS passages,
       avg((epoch_us(b.aimed) - epoch_us(a.aimed)) / 1e6) AS avg_planned_s,
       quantile_cont(b.delay - a.delay, 0.5) AS median_gain_s, quantile_cont(b.delay - a.delay, 0.95) AS p95_gain_s
FROM calls a JOIN calls b
  ON b.journey_ref = a.journey_ref AND b.line_ref = a.line_ref AND b.stop_order = a.stop_order::BIGINT + 1
GROUP BY ALL
