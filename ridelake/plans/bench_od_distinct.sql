SELECT count(DISTINCT (pu_location_id, do_location_id)) AS n FROM trips
