SELECT service, quantile_cont(duration_min, 0.5) AS p50, quantile_cont(duration_min, 0.9) AS p90,
       quantile_cont(duration_min, 0.99) AS p99
FROM trips GROUP BY 1
