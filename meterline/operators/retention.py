"""Drivers who come back: overlaps between weeks, estimated from small daily summaries.

A summary is a theta sketch of the day's drivers. Its size has a fixed limit however many
drive, and summaries can be united and intersected. So a new day needs no earlier trips, and
trips that arrive late or twice do no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A summary holds at most 2^16 hashes (512 KB). The standard error of an overlap is then at
#: most 0.4 % of the drivers of both weeks.
LOG_ENTRIES = 16


def daily_drivers(trips: DataFrame) -> DataFrame:
    """``day, drivers``: one summary per day of pickup. Trips without a pickup time are left out."""
    # Sketches ignore empty strings, so an empty driver id goes in as its hash, as all others do.
    return trips.where("pickup_datetime is not null").groupBy(F.col("pickup_datetime").cast("date").alias("day")).agg(
        F.theta_sketch_agg(F.xxhash64("hack_license"), LOG_ENTRIES).alias("drivers"))


def weekly_retention(days: DataFrame) -> DataFrame:
    """Estimated drivers active in both weeks, for every week (named by its Monday) and each
    later one that has trips; for the week itself, all its drivers. A day may have several summaries."""
    weeks = days.groupBy(F.trunc("day", "week").alias("week")).agg(
        F.theta_union_agg("drivers", LOG_ENTRIES).alias("drivers"))
    last = weeks.agg(F.max("week").alias("last"))  # a single row
    spans = F.sequence("week", "last", F.expr("interval 7 days"))
    pairs = weeks.select("week").join(F.broadcast(last)).select("week", F.explode(spans).alias("later_week"))
    later = weeks.select(F.col("week").alias("later_week"), F.col("drivers").alias("later_drivers"))
    both = F.when(F.col("week") == F.col("later_week"), F.col("drivers")).otherwise(
        F.theta_intersection("drivers", "later_drivers"))
    return pairs.join(later, "later_week").join(weeks, "week").select(
        "week", "later_week", F.theta_sketch_estimate(both).alias("n_drivers_est"))
