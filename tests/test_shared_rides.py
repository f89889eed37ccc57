"""Shareable trips against a comparison of all pairs, on made-up trips."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

from meterline.operators.shared_rides import shareable_rides, with_slots_near

TRIP = ("medallion string, pickup_datetime timestamp_ntz, pickup_latitude double, pickup_longitude double, "
        "dropoff_latitude double, dropoff_longitude double")
START = dt.datetime(2019, 10, 7, 8)


def metres(a, b):
    (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
    h = math.sin((p - r) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((q - s) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(h)))


def shared(a, b):
    return (None not in (a[0], b[0]) and a[0] != b[0] and abs(a[1] - b[1]) <= dt.timedelta(minutes=5)
            and metres(a[2:4], b[2:4]) <= 500 and metres(a[4:], b[4:]) <= 500)


def counts(spark, trips):
    rows = shareable_rides(spark.createDataFrame(trips, TRIP), precision=0).collect()
    return {(r.grid_cell, r.hour): (r.n_trips, r.n_shareable) for r in rows}


def test_equals_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    trips = []
    # Towns near the equator, in the north, across the date line and around both poles.
    for lat, lon, wide in [(0.01, 10.3, 0.02), (40.7, -73.7, 0.03), (-33.2, 179.999, 0.02), (89.995, 50.3, 180), (-89.996, 0.3, 180)]:
        place = lambda: (max(-90.0, min(90.0, lat + rng.uniform(-0.01, 0.01))), (lon + rng.uniform(-wide, wide) + 180) % 360 - 180)
        trips += [(f"taxi {rng.randrange(60)}", START + dt.timedelta(seconds=rng.randrange(1500)), *place(), *place()) for _ in range(250)]
    trips += rng.choices(trips, k=50) + [(None, *t[1:]) for t in trips[:40]]
    n, n_shared = Counter(), Counter()
    for t in trips:
        label = "_".join(str(float(math.copysign(math.floor(abs(v) + 0.5), v)) + 0.0) for v in (t[3], t[2]))
        n[label, t[1].hour] += 1
        n_shared[label, t[1].hour] += any(shared(t, u) for u in trips)
    assert 100 < sum(n_shared.values()) < len(trips) - 100
    assert counts(spark, trips) == {k: (n[k], n_shared[k]) for k in n}


def test_limits_and_unusable_trips(spark):
    here, there = (40.7, -73.9), (40.8, -73.95)
    at = lambda minutes, seconds=0: START + dt.timedelta(minutes=minutes, seconds=seconds)
    assert counts(spark, [("A", at(0), *here, *there), ("B", at(5), *here, *there)]) == {("-74.0_41.0", 8): (2, 2)}
    assert counts(spark, [("A", at(0), *here, *there), ("B", at(5, 1), *here, *there)]) == {("-74.0_41.0", 8): (2, 0)}
    # The same taxi, also in repeated rows, is no partner of itself.
    assert counts(spark, [("A", at(0), *here, *there)] * 3) == {("-74.0_41.0", 8): (3, 0)}
    assert counts(spark, [("A", None, *here, *there), ("B", at(0), 0.0, -73.9, *there), ("C", at(0), *here, None, 1.0),
                          ("D", at(0), *here, 91.0, 1.0), ("E", at(0), *here, 1.0, math.nan)]) == {}


def test_a_crowd_needs_no_pairs(spark):
    # All pairs of one place and time would be 4 * 10^10.
    crowd = spark.range(200_000).selectExpr(
        "'taxi ' || id AS medallion", "timestamp_ntz'2019-10-07 08:00:00' AS pickup_datetime", "40.7 + id * 1e-9D AS pickup_latitude",
        "-73.9D AS pickup_longitude", "40.8D AS dropoff_latitude", "-73.9D AS dropoff_longitude")
    assert [tuple(r)[2:] for r in shareable_rides(crowd).collect()] == [(200_000, 200_000)]


def test_looking_for_partners_takes_few_copies(spark):
    rides = spark.range(5000).selectExpr("id * 7919000000 AS start", *[
        f"{at} + rand({i}) AS {end}_{axis}" for i, (end, axis, at) in enumerate(
            (end, axis, at) for end in ("pickup", "dropoff") for axis, at in (("latitude", 40), ("longitude", -74)))])
    assert 5000 < with_slots_near(rides, 300_000_000, 500).count() < 10 * 5000


def test_a_trip_repeated_very_often(spark):
    # Made up: one row very often, once with a partner and once without. Pairs of rows would be 4 * 10^10.
    rows = spark.range(200_000).selectExpr(
        "'A' AS medallion", "timestamp_ntz'2019-10-07 08:00:00' AS pickup_datetime", "40.7D AS pickup_latitude", "-73.9D AS pickup_longitude",
        "40.8D AS dropoff_latitude", "-73.9D AS dropoff_longitude")
    assert [tuple(r)[2:] for r in shareable_rides(rows).collect()] == [(200_000, 0)]
    partner = rows.limit(1).selectExpr("'B' AS medallion", "pickup_datetime", "pickup_latitude + 0.004D AS pickup_latitude", "pickup_longitude",
                                       "dropoff_latitude", "dropoff_longitude")
    assert [tuple(r)[2:] for r in shareable_rides(rows.union(partner)).collect()] == [(200_001, 200_001)]


def test_trips_are_sent_few_times(spark):
    # Repeated rows are put together and sent to their slots, for each side of one join; then the counts are sent.
    plan = shareable_rides(spark.createDataFrame([], TRIP))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= 5 and plan.count("SortMergeJoin") <= 1
