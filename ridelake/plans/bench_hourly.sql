SELECT CAST(hour(pickup_at) AS INTEGER) AS h, count(*) AS n, avg(trip_miles) AS avg_miles FROM trips GROUP BY 1
