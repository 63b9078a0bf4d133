WITH c AS (SELECT CAST(hour(pickup_at) AS INTEGER) AS h, company, count(*) AS trips FROM trips GROUP BY 1, 2)
SELECT h, company, trips, round(100e0 * trips / sum(trips) OVER (PARTITION BY h), 1) AS pct FROM c
