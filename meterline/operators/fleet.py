"""Fleet analytics: GPS failures, driver earnings and taxi/driver pairings.

All aggregates are keyed by taxi (``medallion``) or driver (``hack_license``). Taxi sizes
are very skewed, so every aggregate here is one that Spark combines map-side (counts,
sums, HyperLogLog sketches): a hot taxi becomes one partial row per task before the
shuffle. Distinct-driver counts go through the (taxi, driver) pairs first, which spreads
a hot taxi over many reducers by its drivers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.functions.numbers import decimal_text, round_half_even_2
from meterline.operators.cleaning import gps_error_flag, moving_flag
from meterline.operators.ranking import top_k


def gps_errors_by_hour(trips: DataFrame) -> DataFrame:
    """GPS failures of moving trips per pickup hour of day; hours without any are absent.

    Trips without a pickup time are left out.
    """
    # Every condition is counted inside the aggregate rather than filtered first, and the
    # null hour drops out through its zero count: a filter on the input or on the grouping
    # key would be pushed below the projections that parse raw lines, inlining the parsing
    # once per use.
    timed = F.col("pickup_datetime").isNotNull()
    per_hour = trips.groupBy(F.hour("pickup_datetime").alias("hour")).agg(
        F.count_if(timed & moving_flag() & gps_error_flag()).alias("n_errors"))
    return per_hour.filter(F.col("n_errors") > 0)


def _error_pct(errors: str, total: str):
    # (errors / total) x 100 in double, in that order, then two-decimal half-even rounding.
    return round_half_even_2((F.col(errors) / F.col(total)) * F.lit(100.0))


def gps_error_rate(trips: DataFrame) -> DataFrame:
    """Per taxi, the percentage of its trips that are GPS failures; no movement test."""
    per_taxi = trips.groupBy("medallion").agg(
        F.count_if(gps_error_flag()).alias("errors"),
        F.count(F.lit(1)).alias("total"),
    )
    return per_taxi.select("medallion", _error_pct("errors", "total").alias("error_pct"))


def worst_gps_taxis(rates: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest rounded failure rates, ties by medallion."""
    return top_k(rates, k, [F.desc("error_pct"), F.asc("medallion")])


def earnings_per_minute(money: Column, secs: Column) -> Column:
    """Money per minute, rounded to cents; 0.0 without positive time."""
    amount = F.coalesce(money, F.lit(0).cast("decimal(22,2)")).cast("double")
    return round_half_even_2(F.when(secs > 0, amount / (secs / F.lit(60.0))).otherwise(F.lit(0.0)))


def driver_earnings_rate(trips: DataFrame) -> DataFrame:
    """Per driver, money per minute of metered time: sum(amount) / (sum(seconds) / 60).

    The money is summed exactly as a decimal; zero-duration trips still add their money.
    A driver with no positive total time gets 0.0.
    """
    per_driver = trips.groupBy("hack_license").agg(
        F.sum("total_amount").alias("money"),
        F.sum("trip_time_in_secs").alias("secs"),
    )
    return per_driver.select("hack_license", earnings_per_minute(F.col("money"), F.col("secs")).alias("per_minute"))


def top_earning_drivers(rates: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest rounded earning rates, ties by driver."""
    return top_k(rates, k, [F.desc("per_minute"), F.asc("hack_license")])


def taxi_driver_pairs(trips: DataFrame) -> DataFrame:
    """Distinct (taxi, driver) pairs with the number of trips of each."""
    return trips.groupBy("medallion", "hack_license").agg(F.count(F.lit(1)).alias("n_trips"))


def drivers_per_taxi(trips: DataFrame) -> DataFrame:
    """Number of distinct drivers per taxi (the empty driver id counts as one driver)."""
    pairs = trips.select("medallion", "hack_license").distinct()
    return pairs.groupBy("medallion").agg(F.count(F.lit(1)).alias("n_drivers"))


def top_taxis_by_drivers(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` taxis with the most distinct drivers, ties by medallion."""
    return top_k(counts, k, [F.desc("n_drivers"), F.asc("medallion")])


def approx_drivers_per_taxi(trips: DataFrame, log2_registers: int = 14) -> DataFrame:
    """Estimated distinct drivers per taxi from HyperLogLog sketches.

    The sketches merge map-side, so the shuffle carries one sketch per taxi and task. A
    sketch starts as a short list of hashes and never outgrows its registers; 2^14 of
    them give a relative standard error of 0.8 %.
    """
    est = trips.groupBy("medallion").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.coalesce(F.col("hack_license"), F.lit("")), log2_registers))
        .alias("n_drivers_est"))
    return est.select("medallion", F.greatest(F.col("n_drivers_est"), F.lit(1)).cast("long")
                      .alias("n_drivers_est"))


def taxi_quality_profile(trips: DataFrame) -> DataFrame:
    """One row per taxi: trips, GPS failures and their rate, distinct drivers, revenue, seconds.

    Aggregates first per (taxi, driver), which both pre-combines a hot taxi and yields the
    distinct drivers, then per taxi.
    """
    per_pair = trips.groupBy("medallion", "hack_license").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(gps_error_flag()).alias("errs"),
        F.sum("total_amount").alias("money"),
        F.sum("trip_time_in_secs").alias("secs"),
    )
    per_taxi = per_pair.groupBy("medallion").agg(
        F.sum("n").alias("n_trips"),
        F.sum("errs").alias("n_gps_errors"),
        F.count(F.lit(1)).alias("n_drivers"),
        F.sum("money").alias("revenue"),
        F.sum("secs").alias("secs"),
    )
    return per_taxi.select(
        "medallion",
        F.col("n_trips").cast("long").alias("n_trips"),
        F.col("n_gps_errors").cast("long").alias("n_gps_errors"),
        _error_pct("n_gps_errors", "n_trips").alias("error_pct"),
        F.col("n_drivers").cast("long").alias("n_drivers"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(22,2)").alias("revenue"),
        F.coalesce(F.col("secs"), F.lit(0.0)).alias("secs"),
    )


def rate_lines(rates: DataFrame, key: str, value: str) -> DataFrame:
    """``key TAB value`` lines, the value with at most two decimals and no trailing zeros."""
    return rates.select(F.concat(F.col(key), F.lit("\t"), decimal_text(F.col(value))).alias("line"))


def repeat_rows_per_taxi(trips: DataFrame) -> DataFrame:
    """Per taxi: rows, distinct rows, rows that repeat an earlier identical row, and their
    share as a percentage rounded like the failure rates.

    Rows are identical when every column is equal, nulls matching nulls. Identical rows
    are grouped first, keyed by the whole row, which spreads a hot taxi over the reducers
    by its distinct trips; the per-taxi step then sums one small row per distinct trip.
    """
    copies = trips.groupBy(*trips.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_taxi = copies.groupBy("medallion").agg(
        F.sum("copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct_rows"),
    )
    repeats = F.col("n_rows") - F.col("n_distinct_rows")
    return per_taxi.select(
        "medallion",
        F.col("n_rows").cast("long").alias("n_rows"),
        F.col("n_distinct_rows").cast("long").alias("n_distinct_rows"),
        repeats.cast("long").alias("n_repeats"),
        round_half_even_2((repeats / F.col("n_rows")) * F.lit(100.0)).alias("repeat_pct"),
    )


def speed_outliers(trips: DataFrame, max_mph: float = 100.0) -> DataFrame:
    """Per taxi, trips whose implied speed no city taxi reaches: a meter or GPS fault that
    the all-zero position test does not catch.

    The implied speed is ``trip_distance / (trip_time_in_secs / 3600)`` in miles per hour,
    defined for trips with a positive metered time and a known distance (``n_timed``).
    Returns ``medallion, n_trips, n_timed, n_too_fast`` (speed above ``max_mph``),
    ``too_fast_pct`` (share of the timed trips, rounded like the failure rates; null when
    none is timed) and ``max_mph`` (highest implied speed, null when none is timed).
    Every aggregate combines map-side.
    """
    timed = (F.col("trip_time_in_secs") > 0) & F.col("trip_distance").isNotNull()
    mph = F.col("trip_distance") / (F.col("trip_time_in_secs") / F.lit(3600.0))
    per_taxi = trips.groupBy("medallion").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.count_if(F.coalesce(timed, F.lit(False))).alias("n_timed"),
        F.count_if(F.coalesce(timed & (mph > F.lit(max_mph)), F.lit(False))).alias("n_too_fast"),
        F.max(F.when(timed, mph)).alias("max_mph"),
    )
    pct = F.when(F.col("n_timed") > 0,
                 round_half_even_2((F.col("n_too_fast") / F.col("n_timed")) * F.lit(100.0)))
    return per_taxi.select("medallion", "n_trips", "n_timed", "n_too_fast",
                           pct.alias("too_fast_pct"), "max_mph")

