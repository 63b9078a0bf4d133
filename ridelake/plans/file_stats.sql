WITH r AS (
  SELECT delivery_id, 'yellow' AS service, count(*) AS n FROM yellow_raw GROUP BY 1
  UNION ALL SELECT delivery_id, 'green', count(*) FROM green_raw GROUP BY 1
  UNION ALL SELECT delivery_id, 'fhvhv', count(*) FROM hvfhv_raw GROUP BY 1)
SELECT f.delivery_id, f.file_name, f.file_bytes, coalesce(r.n, 0) AS raw_rows
FROM landed_files f LEFT JOIN r ON f.delivery_id = r.delivery_id AND f.service = r.service
