SELECT medallion, count(DISTINCT hack_license) AS n_drivers FROM taxi_trips GROUP BY medallion
