WITH counts AS (SELECT medallion, count(DISTINCT hack_license) AS n_drivers FROM taxi_trips GROUP BY medallion)
SELECT CAST(row_number() OVER (ORDER BY n_drivers DESC, medallion) AS INTEGER) AS rank, medallion, n_drivers
FROM counts ORDER BY rank LIMIT 10
