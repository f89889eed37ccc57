WITH RECURSIVE pairs AS (SELECT hack_license, medallion, count(*) AS n FROM taxi_trips WHERE hack_license <> '' GROUP BY ALL),
regular AS (SELECT hack_license, medallion FROM pairs QUALIFY 20 * n >= sum(n) OVER (PARTITION BY hack_license)),
links AS (SELECT DISTINCT a.medallion AS a, b.medallion AS b FROM regular a JOIN regular b USING (hack_license)),
reach AS (SELECT DISTINCT medallion AS a, medallion AS b FROM taxi_trips
          UNION SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a),
fleets AS (SELECT a AS medallion, min(b) AS fleet_id FROM reach GROUP BY a),
sizes AS (SELECT fleet_id, count(DISTINCT medallion) AS n_taxis, count(DISTINCT hack_license) AS n_drivers
          FROM fleets LEFT JOIN regular USING (medallion) GROUP BY fleet_id)
SELECT medallion, fleet_id, n_taxis, n_drivers FROM fleets JOIN sizes USING (fleet_id)
