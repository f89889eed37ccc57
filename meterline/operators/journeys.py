"""Where trips lead: flows between areas, drivers' shifts and waits for the next fare.

Times are cut into buckets as long as the longest gap that counts. Trips of one driver in
the same bucket then always belong together, and a next fare lies in the same bucket or
the one after it. So no task ever holds more of a busy driver than a window of that length,
or one row per bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.numbers import round_half_up
from meterline.functions.times import epoch_micros
from meterline.operators.cleaning import is_located
from meterline.operators.fleet import earnings_per_minute
from meterline.operators.geo import grid_label

MICROS = 1_000_000


def _area(end: str, precision: int) -> Column:
    """Cell of a trip's ``pickup`` or ``dropoff`` position, longitude first."""
    return grid_label(round_half_up(F.col(f"{end}_longitude"), precision),
                      round_half_up(F.col(f"{end}_latitude"), precision))


def area_trip_flows(trips: DataFrame, precision: int = 2) -> DataFrame:
    """Trips, median seconds and money per pair of pickup and drop-off area.

    Trips need both positions. The median is over positive durations, null without any;
    unknown amounts add nothing.
    """
    known = trips.filter(is_located("pickup") & is_located("dropoff"))
    flows = known.groupBy(_area("pickup", precision).alias("from_cell"),
                          _area("dropoff", precision).alias("to_cell"))
    secs = F.col("trip_time_in_secs")
    return flows.agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.median(F.when(secs > 0, secs)).alias("median_secs"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(22,2)").alias("revenue"))


def driver_shift_hours(trips: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """Shifts, hours on duty and earnings per minute of every driver.

    A gap of more than ``gap_minutes`` between the end of all earlier trips and the next
    pickup ends a shift. Trips without both times, or ending before they start, belong to
    no shift but count for the earnings.
    """
    gap = gap_minutes * 60 * MICROS
    usable = F.coalesce(F.col("dropoff_datetime") >= F.col("pickup_datetime"), F.lit(False))
    spans = trips.select("hack_license", "total_amount", "trip_time_in_secs",
                         F.when(usable, epoch_micros(F.col("pickup_datetime"))).alias("start"),
                         F.when(usable, epoch_micros(F.col("dropoff_datetime"))).alias("end"))
    blocks = spans.groupBy("hack_license", F.floor(F.col("start") / gap).alias("block")).agg(
        F.min("start").alias("start"), F.max("end").alias("end"),
        F.sum("total_amount").alias("money"), F.sum("trip_time_in_secs").alias("secs"))
    in_order = Window.partitionBy("hack_license").orderBy(F.asc_nulls_last("start"))
    busy_until = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.col("start").isNotNull() & F.coalesce(F.col("start") - F.col("busy_until") > gap, F.lit(True))
    marked = blocks.withColumn("busy_until", busy_until).withColumn("opens", opens)
    # Time on duty: what each block adds beyond the end of those before it, gaps within a shift included.
    since = F.when(F.col("opens"), F.col("start")).otherwise(F.col("busy_until"))
    added = F.greatest(F.col("end") - since, F.lit(0))
    return marked.groupBy("hack_license").agg(
        F.count_if("opens").alias("n_shifts"),
        (F.coalesce(F.sum(added), F.lit(0)) / F.lit(3600.0 * MICROS)).alias("duty_hours"),
        earnings_per_minute(F.sum("money"), F.sum("secs")).alias("per_minute"))


def trips_as_shifts(trips: DataFrame) -> DataFrame:
    """Every trip with both times, in order, as a shift of its own; unknown amounts are 0."""
    return trips.where("dropoff_datetime >= pickup_datetime").select(
        "hack_license", F.col("pickup_datetime").alias("shift_start"), F.col("dropoff_datetime").alias("shift_end"),
        F.lit(1).cast("long").alias("n_trips"), F.coalesce("total_amount", F.lit(0)).cast("decimal(22,2)").alias("total_amount"))


def merge_shifts(shifts: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """Shifts of one driver that overlap or lie at most ``gap_minutes`` apart made one. The order
    in which shifts are merged does not matter, nor in how many steps."""
    gap = gap_minutes * 60 * MICROS
    joined = [F.min("shift_start").alias("shift_start"), F.max("shift_end").alias("shift_end"),
              F.sum("n_trips").alias("n_trips"), F.sum("total_amount").cast("decimal(22,2)").alias("total_amount")]
    blocks = shifts.groupBy("hack_license", F.floor(epoch_micros(F.col("shift_start")) / gap).alias("block")).agg(*joined)
    in_order = Window.partitionBy("hack_license").orderBy("shift_start")
    busy_until = F.max(epoch_micros(F.col("shift_end"))).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(epoch_micros(F.col("shift_start")) - busy_until > gap, F.lit(True))
    numbered = blocks.withColumn("opens", opens.cast("int")).withColumn("shift", F.sum("opens").over(in_order))
    return numbered.groupBy("hack_license", "shift").agg(*joined).drop("shift")


def next_fare_waits(trips: DataFrame, max_wait_minutes: int = 60, precision: int = 2) -> DataFrame:
    """Per area and hour of drop-off: drop-offs, those followed by another fare of the same
    taxi and driver within ``max_wait_minutes``, and the median wait in seconds."""
    longest = max_wait_minutes * 60 * MICROS
    who = ["medallion", "hack_license"]
    ended = trips.filter(is_located("dropoff") & (F.col("dropoff_datetime") >= F.col("pickup_datetime")))
    at = epoch_micros(F.col("dropoff_datetime"))
    dropoffs = ended.select(*who, at.alias("at"), F.floor(at / longest).alias("block"),
                            _area("dropoff", precision).alias("grid_cell"),
                            F.hour("dropoff_datetime").alias("hour"), F.lit(None).cast("long").alias("pickup"))
    start = epoch_micros(F.col("pickup_datetime"))
    own = F.floor(start / longest)
    pickups = trips.filter(F.col("pickup_datetime").isNotNull()).select(
        *who, start.alias("at"), F.explode(F.array(own - 1, own)).alias("block"),
        F.lit(None).cast("string").alias("grid_cell"), F.lit(None).cast("int").alias("hour"), start.alias("pickup"))
    # Latest first, so the frame of all strictly later pickups only ever grows.
    later = Window.partitionBy(*who, "block").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)
    wait = F.min("pickup").over(later) - F.col("at")
    waits = dropoffs.unionByName(pickups).withColumn("wait", wait).filter("grid_cell is not null")
    secs = F.when(F.col("wait") <= longest, F.col("wait") / MICROS)
    return waits.groupBy("grid_cell", "hour").agg(
        F.count(F.lit(1)).alias("n_dropoffs"), F.count(secs).alias("n_followed"),
        F.median(secs).alias("median_wait_secs"))
