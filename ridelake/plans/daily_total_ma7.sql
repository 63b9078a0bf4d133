WITH d AS (SELECT CAST(pickup_at AS DATE) AS day, service, count(*) AS trips FROM trips GROUP BY ALL),
m AS (SELECT day, round(avg(trips) OVER (PARTITION BY service ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW), 0) AS ma7 FROM d)
SELECT day, sum(ma7) AS ma7_total FROM m GROUP BY 1
