"""The nearest place of every drop-off cell without one, at any distance.

Positions become points on the unit sphere, so neither the poles nor the date line need care,
and space is cut into cubes of several sizes, each four times as wide as the next. Each cell starts
with the widest cubes and goes down to the smaller ones in them that hold places. A cube is given up
when it is farther away than some place in another. So a cell meets few cubes of each size, however
many places there are and however far away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.operators.cleaning import located_dropoffs
from meterline.operators.geo import CELL_KEYS, with_grid_cell
from meterline.sources.sinks import stored

EARTH_METRES = 6_371_000
#: Cube widths from about 97 m to four times the earth's radius, which takes in everything.
WIDTHS = [4.0**n for n in range(-8, 2)]


def _on_earth(lat: str, lon: str) -> Column:
    return F.col(lat).between(-90, 90) & F.col(lon).between(-180, 180)


def _point(lat: str, lon: str) -> list[Column]:
    north, east = F.radians(lat), F.radians(lon)
    return [F.cos(north) * F.cos(east), F.cos(north) * F.sin(east), F.sin(north)]


def distance_metres(lat: tuple[Column, Column], lon: tuple[Column, Column]) -> Column:
    """Great-circle distance of two positions in degrees."""
    half = lambda pair: F.sin(F.radians(pair[0] - pair[1]) / 2)
    chord = half(lat) ** 2 + F.cos(F.radians(lat[0])) * F.cos(F.radians(lat[1])) * half(lon) ** 2
    return 2 * EARTH_METRES * F.asin(F.least(F.sqrt(chord), F.lit(1.0)))


def cells_without_poi(trips: DataFrame, pois_index: DataFrame) -> DataFrame:
    """Drop-offs per grid cell that :func:`~meterline.operators.geo.poi_cell_index` lacks."""
    located = located_dropoffs(trips).where(_on_earth("dropoff_latitude", "dropoff_longitude"))
    cells = with_grid_cell(located, "dropoff_latitude", "dropoff_longitude").groupBy(*CELL_KEYS, "grid_cell").agg(
        F.count(F.lit(1)).alias("n_trips"))
    return cells.join(pois_index.select(*CELL_KEYS), CELL_KEYS, "left_anti")


def nearest_places(cells: DataFrame, pois: DataFrame) -> DataFrame:
    """``grid_cell, n_trips, poi, distance_m`` of each row of ``cells``.

    Of places at the same whole number of metres the smallest name counts. Without any place
    both are null."""
    axes = range(3)
    cube, at, place = ([f"_{name}{i}" for i in axes] for name in ("cube", "at", "place"))
    named = lambda columns, names: [c.alias(n) for c, n in zip(columns, names, strict=True)]
    places = pois.where(_on_earth("lat", "lon")).groupBy("lat", "lon").agg(F.min("poi").alias("poi"))
    places = stored(places.select("*", *named(_point("lat", "lon"), place)), "places")
    cells = stored(cells, "nearest-cells")

    # There is much to compare for few bytes, so the number of tasks must not follow from the size.
    n_tasks = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    near = cells.select(*CELL_KEYS, *named(_point("cell_lat", "cell_lon"), at)).repartition(n_tasks, *CELL_KEYS)
    for c in cube:  # the widest cubes meet at the centre of the earth
        near = near.withColumn(c, F.explode(F.array(F.lit(-1).cast("long"), F.lit(0).cast("long"))))
    of_cell = Window.partitionBy(*CELL_KEYS)
    for width in reversed(WIDTHS[:-1]):
        inner = places.groupBy(*named([F.floor(F.col(c) / width) for c in place], [f"{c}_in" for c in cube])).agg(
            F.min(F.struct(*place)).alias("_some")).withColumns({c: F.floor(F.col(f"{c}_in") / 4) for c in cube})
        low = [F.col(f"{c}_in") * width - F.col(p) for c, p in zip(cube, at, strict=True)]
        least = F.sqrt(sum(F.greatest(d, -d - width, F.lit(0.0)) ** 2 for d in low))
        enough = F.sqrt(sum((F.col(f"_some.{q}") - F.col(p)) ** 2 for q, p in zip(place, at, strict=True)))
        met = near.join(inner, cube).select(*CELL_KEYS, *at, *[F.col(f"{c}_in").alias(c) for c in cube],
                                            least.alias("_least"), F.min(enough).over(of_cell).alias("_enough"))
        # One metre more, as places at the same whole number of metres count too.
        near = met.where(F.col("_least") <= F.col("_enough") + 1.01 / EARTH_METRES).drop("_least", "_enough")

    metres = F.round(distance_metres((F.col("cell_lat"), F.col("lat")), (F.col("cell_lon"), F.col("lon")))).cast("long")
    inside = places.select("lat", "lon", "poi", *named([F.floor(F.col(c) / WIDTHS[0]) for c in place], cube))
    found = near.join(inside, cube).groupBy(*CELL_KEYS).agg(F.min(F.struct(metres.alias("distance_m"), "poi")).alias("_best"))
    return cells.join(found, CELL_KEYS, "left").select("grid_cell", "n_trips", "_best.poi", "_best.distance_m")
