WITH raw AS (SELECT service, source_month, count(*) AS raw_rows FROM normalised GROUP BY 1, 2),
kept AS (SELECT service, source_month, count(*) AS loaded_rows FROM trips GROUP BY 1, 2)
SELECT r.service, r.source_month, r.raw_rows, coalesce(k.loaded_rows, 0) AS loaded_rows,
       r.raw_rows - coalesce(k.loaded_rows, 0) AS dropped,
       round(100e0 * (r.raw_rows - coalesce(k.loaded_rows, 0)) / nullif(r.raw_rows, 0), 2) AS excluded_pct
FROM raw r LEFT JOIN kept k USING (service, source_month)
