-- Trips and zones over the landed tables (DuckDB dialect): the landing that
-- counts per unit, each service's rows normalised, then the cleaning rules.
current_landing AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY service, file_month, chunk
                                 ORDER BY landed_at DESC, delivery_id DESC) AS rn,
           count(*) OVER (PARTITION BY service, file_month, chunk) AS landings
    FROM landed_files WHERE service IN ('yellow', 'green', 'fhvhv')) WHERE rn = 1
),
normalised AS (
  SELECT 'yellow' AS service, 'Yellow' AS company, c.file_month AS source_month,
         r.tpep_pickup_datetime AS pickup_at, r.tpep_dropoff_datetime AS dropoff_at,
         TRY_CAST(r.PULocationID AS SMALLINT) AS pu_location_id, TRY_CAST(r.DOLocationID AS SMALLINT) AS do_location_id,
         TRY_CAST(r.passenger_count AS TINYINT) AS passenger_count, CAST(r.trip_distance AS DOUBLE) AS trip_miles,
         date_diff('second', r.tpep_pickup_datetime, r.tpep_dropoff_datetime) / 60e0 AS duration_min,
         r.fare_amount AS fare, r.tip_amount AS tip, r.tolls_amount AS tolls, r.total_amount AS total,
         r.congestion_surcharge AS congestion_fee, r.airport_fee AS airport_fee, r.cbd_congestion_fee AS cbd_fee,
         TRY_CAST(r.payment_type AS TINYINT) AS payment_type, CAST(NULL AS DOUBLE) AS wait_min,
         CAST(NULL AS DOUBLE) AS driver_pay, CAST(NULL AS BOOLEAN) AS shared, c.delivery_id
  FROM yellow_raw r JOIN current_landing c ON r.delivery_id = c.delivery_id AND c.service = 'yellow'
  UNION ALL
  SELECT 'green', 'Green', c.file_month, r.lpep_pickup_datetime, r.lpep_dropoff_datetime,
         TRY_CAST(r.PULocationID AS SMALLINT), TRY_CAST(r.DOLocationID AS SMALLINT),
         TRY_CAST(r.passenger_count AS TINYINT), CAST(r.trip_distance AS DOUBLE),
         date_diff('second', r.lpep_pickup_datetime, r.lpep_dropoff_datetime) / 60e0,
         r.fare_amount, r.tip_amount, r.tolls_amount, r.total_amount, r.congestion_surcharge,
         CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), TRY_CAST(r.payment_type AS TINYINT),
         CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS BOOLEAN), c.delivery_id
  FROM green_raw r JOIN current_landing c ON r.delivery_id = c.delivery_id AND c.service = 'green'
  UNION ALL
  SELECT 'fhvhv',
         CASE r.hvfhs_license_num WHEN 'HV0002' THEN 'Juno' WHEN 'HV0003' THEN 'Uber'
              WHEN 'HV0004' THEN 'Via' WHEN 'HV0005' THEN 'Lyft' ELSE 'Other HVFHV' END,
         c.file_month, r.pickup_datetime, r.dropoff_datetime,
         TRY_CAST(r.PULocationID AS SMALLINT), TRY_CAST(r.DOLocationID AS SMALLINT),
         CAST(NULL AS TINYINT), CAST(r.trip_miles AS DOUBLE),
         date_diff('second', r.pickup_datetime, r.dropoff_datetime) / 60e0,
         r.base_passenger_fare, r.tips, r.tolls,
         coalesce(r.base_passenger_fare, 0e0) + coalesce(r.tolls, 0e0) + coalesce(r.bcf, 0e0)
           + coalesce(r.sales_tax, 0e0) + coalesce(r.congestion_surcharge, 0e0)
           + coalesce(r.airport_fee, 0e0) + coalesce(r.tips, 0e0) + coalesce(r.cbd_congestion_fee, 0e0),
         r.congestion_surcharge, r.airport_fee, r.cbd_congestion_fee, CAST(NULL AS TINYINT),
         date_diff('second', r.request_datetime, r.pickup_datetime) / 60e0,
         r.driver_pay, r.shared_match_flag = 'Y', c.delivery_id
  FROM hvfhv_raw r JOIN current_landing c ON r.delivery_id = c.delivery_id AND c.service = 'fhvhv'
),
trips AS (
  SELECT * FROM normalised
  WHERE pickup_at >= CAST(source_month AS TIMESTAMP)
    AND pickup_at < CAST(source_month AS TIMESTAMP) + INTERVAL 1 MONTH
    AND dropoff_at > pickup_at
    AND dropoff_at < pickup_at + INTERVAL 6 HOUR
    AND pu_location_id BETWEEN 1 AND 265 AND do_location_id BETWEEN 1 AND 265
    AND coalesce(trip_miles, 0e0) BETWEEN 0e0 AND 200e0
    AND coalesce(total, 0e0) >= 0e0
),
zones AS (
  SELECT CAST(LocationID AS SMALLINT) AS location_id, Borough AS borough, Zone AS zone, service_zone
  FROM zone_lookup
)
