SELECT CAST(pickup_at AS DATE) AS day, count(*) FILTER (WHERE cbd_fee > 0) AS cbd_trips, count(*) AS trips,
       round(100e0 * count(*) FILTER (WHERE cbd_fee > 0) / count(*), 1) AS pct
FROM trips GROUP BY 1
