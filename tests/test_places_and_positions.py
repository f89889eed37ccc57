"""Nearest places and repaired positions on small cases worked out by hand."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from meterline.operators import geo, nearest, positions

POI = "lat double, lon double, poi string, category string"
CELL = "cell_lat double, cell_lon double, grid_cell string, n_trips long"


def metres(a, b):
    (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
    h = math.sin((p - r) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((q - s) / 2) ** 2
    return round(2 * 6_371_000 * math.asin(min(1, math.sqrt(h))))


def test_nearest_place_equals_a_comparison_with_all(spark):
    rng = random.Random(2)
    # Made-up places: a dense town, one across the date line, one near the pole.
    places = [(40 + rng.random() / 20, -74 + rng.random() / 20, f"p{i}") for i in range(300)]
    places += [(0.0, 179.999, "date line"), (89.9, 10.0, "north"), (95.0, 0.0, "nowhere"), (None, 1.0, "unknown")]
    cells = [(round(40 + rng.random() / 10, 3), round(-74 + rng.random() / 10, 3)) for _ in range(80)]
    cells += [(0.0, -179.999), (89.9, -170.0), (-33.0, 151.0), (-90.0, 0.0), (41.5, -75.0)]
    rows = spark.createDataFrame([(*c, str(c), 1) for c in set(cells)], CELL)
    found = {r.grid_cell: (r.distance_m, r.poi) for r in nearest.nearest_places(
        rows, spark.createDataFrame([(*p, None) for p in places], POI)).collect()}
    real = [p for p in places if p[0] is not None and p[0] <= 90]
    assert found == {str(c): min((metres(c, p[:2]), p[2]) for p in real) for c in set(cells)}
    none = nearest.nearest_places(rows, spark.createDataFrame([], POI)).collect()
    assert len(none) == len(found) and all(r.poi is None and r.distance_m is None for r in none)


def test_many_places_far_away_need_no_pairs(spark):
    # All pairs would be 2 * 10^9.
    pois = spark.range(100_000).selectExpr("40 + rand(1) / 5 AS lat", "-74 + rand(2) / 5 AS lon", "'p' || id AS poi", "'' AS category")
    cells = spark.range(20_000).selectExpr("42 + id % 200 / 1000 AS cell_lat", "-74 + floor(id / 200) / 1000 AS cell_lon",
                                           "CAST(id AS string) AS grid_cell", "1L AS n_trips")
    found = nearest.nearest_places(cells, pois).selectExpr("count(poi)", "min(distance_m) > 190000").first()
    assert tuple(found) == (20_000, True)


def test_ties_and_cells_with_places(spark):
    pois = spark.createDataFrame([(10.0, 20.0, "b", None), (10.0, 20.0, "a", None), (10.002, 20.0, "c", None)], POI)
    trips = spark.createDataFrame([("M", None, 20.0, lat) for lat in (10.0, 10.001, 10.001, 100.0)],
                                  "medallion string, dropoff_datetime timestamp_ntz, dropoff_longitude double, dropoff_latitude double")
    cells = nearest.cells_without_poi(trips, geo.poi_cell_index(pois))
    assert [tuple(r) for r in nearest.nearest_places(cells, pois).collect()] == [("10.001_20.0", 2, "a", 111)]


TRIP = ("line_id long, medallion string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, pickup_longitude double, "
        "pickup_latitude double, dropoff_longitude double, dropoff_latitude double")


def trip(line, start, end, pickup, dropoff, taxi="M"):
    at = lambda minute: None if minute is None else dt.datetime(2019, 10, 7) + dt.timedelta(minutes=minute)
    return (line, taxi, at(start), at(end), *(pickup or (0.0, 0.0)), *(dropoff or (0.0, 0.0)))


@pytest.mark.parametrize("rows,line,pickup,dropoff", [
    # The taxi's last drop-off before the pickup; another taxi doesn't count.
    ([trip(1, 0, 10, (1, 1), (2, 2)), trip(2, 15, 20, None, (3, 3)), trip(3, 0, 14, (8, 8), (9, 9), "N")], 2, "repaired 2", "given 3"),
    # The next pickup after the drop-off.
    ([trip(1, 0, 10, (1, 1), None), trip(2, 15, 20, (4, 4), (3, 3)), trip(3, 30, 40, (5, 5), (3, 3))], 1, "given 1", "repaired 4"),
    # Exactly 60 minutes count, one more does not.
    ([trip(1, 0, 10, (1, 1), (2, 2)), trip(2, 70, 80, None, (3, 3))], 2, "repaired 2", "given 3"),
    ([trip(1, 0, 10, (1, 1), (2, 2)), trip(2, 71, 80, None, (3, 3))], 2, "missing None", "given 3"),
    # The neighbour's own position is missing, though an earlier trip has one.
    ([trip(1, 0, 5, (1, 1), (2, 2)), trip(2, 6, 9, (1, 1), None), trip(3, 10, 12, None, (3, 3))], 3, "missing None", "given 3"),
    # Ties go to the smallest line; a trip is no neighbour of itself.
    ([trip(5, 0, 10, (1, 1), (6, 6)), trip(4, 0, 10, (1, 1), (7, 7)), trip(1, 10, 10, None, (3, 3))], 1, "repaired 7", "given 3"),
    ([trip(1, 10, 10, None, None), trip(2, None, None, None, None)], 1, "missing None", "missing None"),
])
def test_missing_positions(spark, rows, line, pickup, dropoff):
    found = {r.line_id: r for r in positions.repair_positions(spark.createDataFrame(
        [tuple(float(v) if isinstance(v, int) and i > 3 else v for i, v in enumerate(r)) for r in rows], TRIP)).collect()}
    r, text = found[line], lambda v: None if v is None else int(v)
    assert len(found) == len(rows)
    assert f"{r.pickup_source} {text(r.pickup_latitude)}" == pickup and r.pickup_latitude == r.pickup_longitude
    assert f"{r.dropoff_source} {text(r.dropoff_latitude)}" == dropoff and r.dropoff_latitude == r.dropoff_longitude
