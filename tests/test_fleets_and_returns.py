"""Taxi fleets, returning drivers and drop-off levels on made-up trips."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations_with_replacement

from meterline.operators.drilldown import dropoff_drilldown
from meterline.operators.taxi_fleets import taxi_fleets
from meterline.plans import jobs

PAIR = "medallion string, hack_license string"


def test_fleets_follow_chains_of_regular_drivers(spark):
    # d1 links A and B, d2 links B and C; d3 is regular on D only: 1 of its 21 trips is with A. E has no driver.
    trips = [("A", "d1"), ("B", "d1"), ("B", "d2"), ("C", "d2")] + [("D", "d3")] * 20 + [("A", "d3"), ("E", ""), ("D", "")]
    found = {tuple(r) for r in taxi_fleets(spark.createDataFrame(trips, PAIR)).collect()}
    assert found == {("A", "A", 3, 2), ("B", "A", 3, 2), ("C", "A", 3, 2), ("D", "D", 1, 1), ("E", "E", 1, 0)}
    # With one trip less, the trip with A is exactly 5 %.
    trips.remove(("D", "d3"))
    found = {tuple(r)[:4] for r in taxi_fleets(spark.createDataFrame(trips, PAIR)).collect()}
    assert ("D", "A", 4, 3) in found and ("E", "E", 1, 0) in found
    assert taxi_fleets(spark.createDataFrame([], PAIR)).count() == 0


def test_a_long_chain_and_a_driver_of_many_taxis(spark):
    chain = [(f"T{i + j:03}", f"c{i}") for i in range(60) for j in (0, 1)]
    hub = [(f"H{i:03}", "hub") for i in range(300)]  # regular on none of them
    found = {r.medallion: (r.fleet_id, r.n_taxis, r.n_drivers) for r in taxi_fleets(spark.createDataFrame(chain + hub, PAIR)).collect()}
    assert all(found[f"T{i:03}"] == ("T000", 61, 60) for i in range(61))
    assert all(found[f"H{i:03}"] == (f"H{i:03}", 1, 0) for i in range(300))


def test_returning_drivers_added_day_by_day(spark, scratch):
    rng, monday = random.Random(5), dt.datetime(2019, 9, 30)
    days = [d for d in range(28) if not 14 <= d < 21]  # the third week has no trips
    trips = [(str(rng.randint(0, 400)) if i else "", monday + dt.timedelta(days=d, hours=rng.randint(0, 23))) for d in days for i in range(90)]
    schema = "hack_license string, pickup_datetime timestamp_ntz"
    for d in [*days, 3]:  # one day is added twice
        new = [t for t in trips if (t[1] - monday).days == d]
        jobs.add_driver_days(spark.createDataFrame([*new, ("x", None)], schema), f"{scratch}/daily")
    jobs.add_driver_days(spark.createDataFrame(trips, schema), f"{scratch}/whole")
    active = {}
    for driver, at in trips:
        active.setdefault((monday + dt.timedelta(days=(at - monday).days // 7 * 7)).date(), set()).add(driver)
    # So few drivers fit into the summaries whole.
    exact = {(a, b): len(active[a] & active[b]) for a, b in combinations_with_replacement(sorted(active), 2)}
    for folder in ("daily", "whole"):
        assert {(r.week, r.later_week): r.n_drivers_est for r in jobs.driver_retention(spark, f"{scratch}/{folder}").collect()} == exact


def test_returning_drivers_beyond_the_size_of_a_summary(spark, scratch):
    week = "timestamp_ntz'2019-10-07 08:00:00' + make_interval(0, 0, {})"
    first = spark.range(300_000).selectExpr("cast(id as string) hack_license", week.format(0) + " pickup_datetime")
    second = spark.range(250_000, 600_000).selectExpr("cast(id as string) hack_license", week.format(1) + " pickup_datetime")
    jobs.add_driver_days(first.unionByName(second), scratch)
    found = [r.n_drivers_est for r in jobs.driver_retention(spark, scratch).orderBy("week", "later_week").collect()]
    for estimate, exact, either in zip(found, (300_000, 50_000, 350_000), (300_000, 600_000, 350_000), strict=True):
        assert abs(estimate - exact) <= 0.03 * either


def test_cells_are_rounded_from_the_position_itself(spark):
    at = dt.datetime(2019, 10, 6, 9, 59)
    trips = spark.createDataFrame([("A", at, -73.9446, 40.5), ("A", at, -73.9446, 40.5), ("B", None, -73.9, 40.5), ("B", at, 0.0, 40.5)],
                                  "medallion string, dropoff_datetime timestamp_ntz, dropoff_longitude double, dropoff_latitude double")
    rows = [tuple(r) for r in dropoff_drilldown(trips).collect()]
    places = {3: "40.5_-73.945", 2: "40.5_-73.94", 1: "40.5_-73.9", 0: "all"}  # -73.945 would give -73.95
    assert sorted(rows) == sorted((n, p, t, 2, 1) for n, p in places.items() for t in ("2019-10-06 09", "2019-10-06", "all"))


def test_levels_are_counted_apart(spark):
    at = lambda hour: dt.datetime(2019, 10, 6, hour)
    # A trip without a taxi counts like one of a taxi without a name; a repeated row counts again.
    trips = spark.createDataFrame([("A", at(9), -73.94, 40.5), ("A", at(9), -73.94, 40.5), ("A", at(10), -73.94, 40.5), (None, at(9), -73.94, 40.5)],
                                  "medallion string, dropoff_datetime timestamp_ntz, dropoff_longitude double, dropoff_latitude double")
    found = dropoff_drilldown(trips)
    assert {tuple(r)[2:] for r in found.collect()} == {("2019-10-06 09", 3, 2), ("2019-10-06 10", 1, 1), ("2019-10-06", 4, 2), ("all", 4, 2)}
    # Counted together, the levels of a trip would all be held by one task. The totals are counted once more.
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("partial_count(1)") == 4 + 1
