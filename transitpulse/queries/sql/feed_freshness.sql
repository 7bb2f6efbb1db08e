SELECT source, dt, count(*) AS record_count, count(*) FILTER (age > 600) AS stale_records,
       count(*) FILTER (age < 0) AS future_records, count(*) FILTER (lag > 3600) AS late_records,
       quantile_cont(age, 0.5) AS median_age_s, quantile_cont(lag, 0.99) AS p99_lag_s
FROM (
    SELECT DISTINCT *, (epoch_us(polled_at) - epoch_us(recorded_at)) / 1e6 AS age,
           (epoch_us(arrived_at) - epoch_us(polled_at)) / 1e6 AS lag
    FROM ($records)
)
GROUP BY ALL
