SELECT pu_location_id, date_trunc('hour', pickup_at) AS hour_start, count(*) AS trips,
       CAST(isodow(date_trunc('hour', pickup_at)) AS INTEGER) AS dow
FROM trips GROUP BY 1, 2
