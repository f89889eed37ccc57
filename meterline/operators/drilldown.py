"""Drop-offs at every level of place and time, from the whole region down to a cell and hour."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions.numbers import round_half_up
from meterline.operators.cleaning import located_dropoffs
from meterline.operators.geo import grid_label

PLACE_LEVELS = (3, 2, 1, 0)


def dropoff_drilldown(trips: DataFrame) -> DataFrame:
    """Drop-offs and distinct taxis per place and period.

    ``place_level`` is the number of decimals of the cell, 0 for everywhere; a period is an hour,
    a date or ``all``. Trips are counted per taxi first, so the largest groups, which hold all trips,
    reach their task as one row per taxi at most. Hardly any two trips share a taxi, a fine cell and an hour,
    so a task holds nearly as many counts as it makes rows; each level has tasks of its own to hold fewer."""
    time = F.col("dropoff_datetime").cast("string")
    periods = F.array(F.substring(time, 1, 13), F.substring(time, 1, 10), F.lit("all"))
    timed = located_dropoffs(trips).where("dropoff_datetime is not null").withColumn("period", F.explode(periods))
    levels = ["place_level", "lat", "lon", "period"]

    def per_taxi(level: int) -> DataFrame:
        lat, lon = (round_half_up(F.col(f"dropoff_{c}"), level) if level else F.lit(None).cast("double") for c in ("latitude", "longitude"))
        placed = timed.select(F.lit(level).alias("place_level"), lat.alias("lat"), lon.alias("lon"), "period", "medallion")
        return placed.groupBy(*levels, "medallion").agg(F.count(F.lit(1)).alias("n"))

    counts = reduce(DataFrame.union, map(per_taxi, PLACE_LEVELS))
    totals = counts.groupBy(*levels).agg(F.sum("n").alias("n_dropoffs"), F.count(F.lit(1)).alias("n_taxis"))
    place = F.when(F.col("place_level") == 0, "all").otherwise(grid_label(F.col("lat"), F.col("lon")))
    return totals.select("place_level", place.alias("place"), "period", "n_dropoffs", "n_taxis")
