WITH g AS (
  SELECT z.zone, z.borough, count(*) AS trips, avg(t.total) AS avg_total, avg(t.trip_miles) AS avg_miles
  FROM trips t JOIN zones z ON t.pu_location_id = z.location_id GROUP BY 1, 2)
SELECT zone, borough, trips, round(100e0 * trips / sum(trips) OVER (), 2) AS share_pct,
       round(avg_total, 2) AS avg_total, round(avg_miles, 2) AS avg_miles
FROM g ORDER BY trips DESC, zone, borough LIMIT 15
