"""Fleets: taxis that regular drivers have in common, directly or through further taxis."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.operators.components import connected_components
from meterline.operators.joins import with_facts
from meterline.sources.sinks import stored


def regular_taxis(trips: DataFrame, min_percent: int = 5) -> DataFrame:
    """``hack_license, medallion, first``: the taxis with at least ``min_percent`` of a driver's
    trips, and the smallest of them. Trips with an empty driver name no driver.

    Trips are counted per driver and taxi first, so a busy driver is one row per taxi."""
    pairs = trips.where("hack_license <> ''").groupBy("hack_license", "medallion").agg(F.count(F.lit(1)).alias("n"))
    own = Window.partitionBy("hack_license")
    regular = pairs.withColumn("total", F.sum("n").over(own)).where(F.col("n") * 100 >= F.col("total") * min_percent)
    return regular.select("hack_license", "medallion", F.min("medallion").over(own).alias("first"))


def taxi_fleets(trips: DataFrame, min_percent: int = 5) -> DataFrame:
    """Every taxi with its fleet, named by the fleet's smallest taxi, and the fleet's taxis and
    regular drivers. A taxi that shares no regular driver is a fleet of its own.

    A driver links its taxis to the smallest one only: fewer links than pairs, same fleets."""
    regular = stored(regular_taxis(trips, min_percent), "regular-taxis")
    fleets = connected_components(regular.select(F.col("first").alias("a"), F.col("medallion").alias("b")))
    # Each driver counts at the first of its taxis, so once in its fleet.
    drivers = regular.where("medallion = first").groupBy("medallion").agg(F.count(F.lit(1)).alias("n"))
    taxis = trips.select("medallion").distinct().join(drivers, "medallion", "left")
    taxis = taxis.join(fleets, F.col("medallion") == F.col("node"), "left").select(
        "medallion", F.coalesce("component", "medallion").alias("fleet_id"), F.coalesce("n", F.lit(0)).alias("n"))
    sizes = taxis.groupBy(F.col("fleet_id").alias("_fleet")).agg(
        F.count(F.lit(1)).alias("n_taxis"), F.sum("n").alias("n_drivers"))
    return with_facts(taxis.drop("n"), "fleet_id", sizes, "_fleet", count_col="n_taxis")
