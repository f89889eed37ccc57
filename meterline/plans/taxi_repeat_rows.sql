WITH copies AS (SELECT *, count(*) AS copies FROM taxi_trips GROUP BY ALL)
SELECT medallion, CAST(sum(copies) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_distinct_rows,
       CAST(sum(copies) - count(*) AS BIGINT) AS n_repeats,
       (CAST(printf('%.2f', CAST(sum(copies) - count(*) AS DOUBLE) / CAST(sum(copies) AS DOUBLE) * 100) AS DOUBLE) + 0.0) AS repeat_pct
FROM copies GROUP BY medallion
