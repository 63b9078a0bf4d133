WITH d AS (SELECT CAST(pickup_at AS DATE) AS day, service, count(*) AS trips FROM trips GROUP BY ALL)
SELECT day, max(trips) FILTER (WHERE service = 'yellow') AS yellow, max(trips) FILTER (WHERE service = 'green') AS green,
       max(trips) FILTER (WHERE service = 'fhvhv') AS fhvhv
FROM d GROUP BY 1
