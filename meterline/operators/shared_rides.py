"""Trips that could have shared a taxi with another trip.

Dense places would make too many pairs to look at, so pairs are looked for only where they
are rare. Trips are sent to wide slots of time and place, each trip to its own. There they are first
put into slots so small that any two in one are close enough in time and at both ends: with a second
taxi there, all trips of the small slot have a partner. Only trips without one are then compared with
the trips in and around their wide slot, and few small slots around a trip can hold such trips,
however many trips there are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.numbers import round_half_up
from meterline.functions.times import epoch_micros, from_epoch_micros
from meterline.operators.cleaning import COORDINATES, is_located
from meterline.operators.geo import grid_label
from meterline.operators.nearest import EARTH_METRES, distance_metres

_RIDE = ["medallion", "start", *COORDINATES]
_CELLS_PER_BAND = 10_000_000
#: Width of the slots in which partners are looked for, in times and distances that count. Wide slots need
#: few copies of each trip, and the first partner found in one ends the search there.
_SLOT_REACHES = 12


def _degrees(metres: float) -> float:
    """Length of an arc of a great circle in degrees."""
    return math.degrees(metres / EARTH_METRES)


def _cells_around(band: Column, size: float) -> Column:
    """Number of cells in a band of latitude. They are at most ``size`` degrees of a great circle wide."""
    edge = F.least(F.abs(band), F.abs(band + 1)) * size
    return F.greatest(F.ceil(360 / size * F.cos(F.radians(edge))), F.lit(1))


def _cell(end: str, size: float) -> Column:
    """The cell that holds a trip's ``pickup`` or ``dropoff`` position, ``size`` degrees high."""
    band = F.floor(F.col(f"{end}_latitude") / size)
    n = _cells_around(band, size)
    return band * _CELLS_PER_BAND + F.floor((F.col(f"{end}_longitude") + 180) / 360 * n) % n


def _with_cells_near(rides: DataFrame, name: str, end: str, size: float, reach: float) -> DataFrame:
    """A row for each cell with a point at most ``reach`` degrees of a great circle from the position."""
    lat, lon = F.col(f"{end}_latitude"), F.col(f"{end}_longitude") + 180
    # Around a pole every longitude is near.
    aside = F.when(F.abs(lat) + reach < 90, F.degrees(F.asin(math.sin(math.radians(reach)) / F.cos(F.radians(lat))))).otherwise(180)
    n = _cells_around(F.col("_band"), size)
    first, last = F.floor((lon - aside) / 360 * n), F.floor((lon + aside) / 360 * n)
    rides = rides.withColumn("_band", F.explode(F.sequence(F.floor((lat - reach) / size), F.floor((lat + reach) / size))))
    rides = rides.withColumn("_place", F.explode(F.sequence(first, F.least(last, first + n - 1))))
    return rides.withColumn(name, F.col("_band") * _CELLS_PER_BAND + F.pmod("_place", n)).drop("_band", "_place")


def with_slots_near(rides: DataFrame, apart: int, max_metres: float) -> DataFrame:
    """A row for each wide slot, ``_time, _from, _to``, that can hold a partner of a ride at most ``apart``
    microseconds and ``max_metres`` away."""
    large, reach = _degrees(_SLOT_REACHES * max_metres), _degrees(1.001 * max_metres)
    time = lambda start: F.floor(start / (_SLOT_REACHES * apart))
    rides = rides.withColumn("_time", F.explode(F.sequence(time(F.col("start") - apart), time(F.col("start") + apart))))
    return _with_cells_near(_with_cells_near(rides, "_from", "pickup", large, reach), "_to", "dropoff", large, reach)


def shareable_rides(trips: DataFrame, max_minutes: int = 5, max_metres: float = 500, precision: int = 2) -> DataFrame:
    """``grid_cell, hour, n_trips, n_shareable`` by pickup area and hour of the day.

    Trips need a pickup time and both positions. Two of different taxis are shareable if they start at most
    ``max_minutes`` apart and at most ``max_metres`` apart, and end as near to each other. Repeated rows
    count each time; a trip of an unknown taxi has no partner.
    """
    located = trips.where(is_located("pickup") & is_located("dropoff") & F.col("pickup_datetime").isNotNull())
    for end in ("pickup", "dropoff"):
        located = located.where(F.col(f"{end}_latitude").between(-90, 90) & F.col(f"{end}_longitude").between(-180, 180))
    trips = located.select("medallion", epoch_micros(F.col("pickup_datetime")).alias("start"), *COORDINATES)
    rides = trips.where("medallion is not null").groupBy(*_RIDE).agg(F.count(F.lit(1)).alias("n"))

    apart, slot = max_minutes * 60_000_000, ["_time", "_from", "_to"]
    large, reach = _degrees(_SLOT_REACHES * max_metres), _degrees(1.001 * max_metres)
    own = [F.floor(F.col("start") / (_SLOT_REACHES * apart)), _cell("pickup", large), _cell("dropoff", large)]
    placed = rides.withColumns(dict(zip(slot, own, strict=True))).repartition(*slot)
    # The diagonal of such a cell is 0.99 times the distance that counts.
    small = _degrees(0.7 * max_metres)
    close = Window.partitionBy(*slot, F.floor(F.col("start") / apart), _cell("pickup", small), _cell("dropoff", small))
    alone = placed.withColumns({"_first": F.min("medallion").over(close), "_last": F.max("medallion").over(close)}).where("_first = _last")

    others = with_slots_near(rides, apart, max_metres).select(*[F.col(c).alias(f"other_{c}") for c in _RIDE], *slot)
    near = (F.abs(F.col("start") - F.col("other_start")) <= apart) & (F.col("medallion") != F.col("other_medallion"))
    for end in ("pickup", "dropoff"):  # cheap to see, and most are too far
        near = near & (F.abs(F.col(f"{end}_latitude") - F.col(f"other_{end}_latitude")) <= reach)
    for end in ("pickup", "dropoff"):
        lat, lon = ((F.col(f"{end}_{c}"), F.col(f"other_{end}_{c}")) for c in ("latitude", "longitude"))
        near = near & (distance_metres(lat, lon) <= max_metres)
    same_slot = [alone[c] == others[c] for c in slot]
    unshared = alone.join(others, [*same_slot, near], "left_anti")

    # All trips of known taxis count as shareable, less those without a partner.
    areas = [round_half_up(F.col(f"pickup_{c}"), precision).alias(c) for c in ("longitude", "latitude")]
    hour = F.hour(from_epoch_micros(F.col("start"))).alias("hour")
    known = F.when(F.col("medallion").isNotNull(), 1).otherwise(0)
    parts = [rows.select(*areas, hour, n.cast("long").alias("n_trips"), shared.cast("long").alias("n_shareable"))
             for rows, n, shared in ((trips, F.lit(1), known), (unshared, F.lit(0), -F.col("n")))]
    counts = parts[0].union(parts[1]).groupBy("longitude", "latitude", "hour").agg(
        F.sum("n_trips").alias("n_trips"), F.sum("n_shareable").alias("n_shareable"))
    return counts.select(grid_label(F.col("longitude"), F.col("latitude")).alias("grid_cell"), "hour", "n_trips", "n_shareable")
