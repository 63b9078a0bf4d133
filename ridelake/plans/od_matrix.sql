WITH p AS (SELECT pu_location_id, do_location_id, count(*) AS trips, avg(trip_miles) AS am, avg(total) AS at
           FROM trips GROUP BY 1, 2)
SELECT p.pu_location_id, p.do_location_id, o.zone AS origin, d.zone AS destination, p.trips,
       round(p.am, 2) AS avg_miles, round(p.at, 2) AS avg_total
FROM p LEFT JOIN zones o ON p.pu_location_id = o.location_id LEFT JOIN zones d ON p.do_location_id = d.location_id
