WITH tagged AS (
  SELECT service, source_month,
    CASE
      WHEN NOT coalesce(pickup_at >= CAST(source_month AS TIMESTAMP) AND pickup_at < CAST(source_month AS TIMESTAMP) + INTERVAL 1 MONTH, false) THEN 'outside_month'
      WHEN NOT coalesce(dropoff_at > pickup_at, false) THEN 'bad_duration'
      WHEN NOT coalesce(dropoff_at < pickup_at + INTERVAL 6 HOUR, false) THEN 'too_long'
      WHEN NOT coalesce(pu_location_id BETWEEN 1 AND 265 AND do_location_id BETWEEN 1 AND 265, false) THEN 'bad_zone'
      WHEN NOT coalesce(coalesce(trip_miles, 0e0) BETWEEN 0e0 AND 200e0, false) THEN 'bad_miles'
      WHEN NOT coalesce(coalesce(total, 0e0) >= 0e0, false) THEN 'negative_total'
    END AS rule
  FROM normalised)
SELECT service, source_month, rule, count(*) AS rows FROM tagged WHERE rule IS NOT NULL GROUP BY 1, 2, 3
