SELECT medallion, hack_license, count(*) AS n_trips FROM taxi_trips GROUP BY medallion, hack_license
