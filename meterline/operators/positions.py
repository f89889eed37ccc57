"""Missing trip positions filled from the same taxi's trip before or after.

A taxi is taken to stand still between trips: it picks up where it last dropped off. Times
are cut into blocks as long as the longest gap that counts, so a neighbouring trip lies in
the same block or the next, and no task holds more of a busy taxi than two blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.times import epoch_micros
from meterline.operators.cleaning import COORDINATES, is_located

MICROS = 1_000_000


def _neighbours(trips: DataFrame, end: str, other: str, direction: int, longest: int) -> DataFrame:
    """``line_id`` and ``position`` (null if unknown there too) for trips without a position at their
    ``end``, from the trip whose ``other`` end came last before it (``direction`` 1) or first after
    it (-1), at most ``longest`` microseconds away. Ties go to the smallest line id."""
    time = lambda side: direction * epoch_micros(F.col(f"{side}_datetime"))
    block = lambda at: F.floor(at / longest)
    place = F.when(is_located(other), F.struct(F.col(f"{other}_longitude").alias("lon"), F.col(f"{other}_latitude").alias("lat")))
    offered = trips.where(time(other).isNotNull()).select(
        "medallion", F.explode(F.array(block(time(other)), block(time(other)) + 1)).alias("block"), time(other).alias("at"),
        F.lit(0).alias("asks"), "line_id", place.alias("place"))
    asked = trips.where(~F.coalesce(is_located(end), F.lit(False)) & time(end).isNotNull()).select(
        "medallion", block(time(end)).alias("block"), time(end).alias("at"), F.lit(1).alias("asks"), "line_id",
        F.lit(None).cast("struct<lon double, lat double>").alias("place"))
    # The last offer before a question is the best one, and the one before that second best.
    in_order = Window.partitionBy("medallion", "block").orderBy("at", "asks", F.desc("line_id")).rowsBetween(
        Window.unboundedPreceding, -1)
    last = lambda value: F.last(F.when(F.col("asks") == 0, value), ignorenulls=True).over(in_order)
    rows = offered.unionByName(asked).withColumn("best", last(F.struct("at", "line_id", "place")))
    rows = rows.withColumn("second", last(F.struct(F.col("best").alias("offer"))))
    chosen = F.when(F.col("best.line_id") == F.col("line_id"), F.col("second.offer")).otherwise(F.col("best"))
    answers = rows.where("asks = 1").select("line_id", F.col("at").alias("asked_at"), chosen.alias("offer"))
    return answers.where(F.col("asked_at") - F.col("offer.at") <= longest).select("line_id", F.col("offer.place").alias(f"{end}_place"))


def repair_positions(trips: DataFrame, max_minutes: int = 60) -> DataFrame:
    """The four coordinates of every trip with ``pickup_source`` and ``dropoff_source``: ``given``,
    ``repaired`` or ``missing``.

    ``trips`` has a unique ``line_id``. A position is missing if a coordinate is null or 0. A pickup is
    filled from the taxi's latest drop-off before it and a drop-off from its next pickup, if
    that is at most ``max_minutes`` away and its own position was given; else both coordinates are null.
    """
    longest = max_minutes * 60 * MICROS
    rows = trips.select("line_id", "medallion", "pickup_datetime", "dropoff_datetime", *COORDINATES)
    found = rows.join(_neighbours(rows, "pickup", "dropoff", 1, longest), "line_id", "left").join(
        _neighbours(rows, "dropoff", "pickup", -1, longest), "line_id", "left")

    def repaired(end: str) -> list[Column]:
        known, place = is_located(end), F.col(f"{end}_place")
        return [F.when(known, F.col(f"{end}_{name}")).otherwise(place[short]).alias(f"{end}_{name}")
                for name, short in (("longitude", "lon"), ("latitude", "lat"))]

    source = lambda end: F.when(is_located(end), "given").when(F.col(f"{end}_place").isNotNull(), "repaired").otherwise(
        "missing").alias(f"{end}_source")
    return found.select("line_id", *repaired("pickup"), *repaired("dropoff"), source("pickup"), source("dropoff"))
