SELECT CAST(least(floor(trip_miles), 30) AS INTEGER) AS miles, service, count(*) AS trips
FROM trips WHERE trip_miles IS NOT NULL GROUP BY 1, 2
