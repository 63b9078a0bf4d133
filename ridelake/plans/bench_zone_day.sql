SELECT pu_location_id, CAST(pickup_at AS DATE) AS d, count(*) AS n FROM trips GROUP BY 1, 2
