SELECT count(*) FILTER (WHERE trip_miles > 10) AS n FROM trips
