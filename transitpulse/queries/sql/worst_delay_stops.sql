SELECT day, (row_number() OVER (PARTITION BY day ORDER BY median_delay_s DESC, stop_ref))::INTEGER AS stop_rank,
       stop_ref, calls, median_delay_s
FROM (
    SELECT aimed::DATE AS day, stop_ref, count(*) AS calls, median(delay) AS median_delay_s
    FROM ($final_reports)
    WHERE stop_ref <> '' AND delay IS NOT NULL AND NOT is_cancelled
    GROUP BY ALL HAVING count(*) >= 5
)
QUALIFY stop_rank <= 10
