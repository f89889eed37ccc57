"""Row filters and flags over typed trips.

Trips keep repeated rows: every filter here returns a sub-multiset of its input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COORDINATES = ["pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"]


def gps_error_flag(lon_lat_columns: list[str] | None = None) -> Column:
    """True when all four coordinates equal 0 (0.0 and -0.0 alike); false if any is null."""
    columns = lon_lat_columns or COORDINATES
    all_zero = F.lit(True)
    for name in columns:
        all_zero = all_zero & (F.col(name) == F.lit(0.0))
    return F.coalesce(all_zero, F.lit(False))


def moving_flag() -> Column:
    """Positive duration or positive distance; a null operand counts as not positive."""
    moved = (F.col("trip_time_in_secs") > 0) | (F.col("trip_distance") > 0)
    return F.coalesce(moved, F.lit(False))


def flag_gps_errors(trips: DataFrame) -> DataFrame:
    """One row per trip with ``is_gps_error``."""
    return trips.select(
        "medallion", "hack_license", "pickup_datetime", "trip_time_in_secs", "trip_distance",
        gps_error_flag().alias("is_gps_error"),
    )


def moving_trips(trips: DataFrame) -> DataFrame:
    """Trips that moved: positive duration or positive distance."""
    return trips.filter(moving_flag())


def is_located(end: str) -> Column:
    """Whether both coordinates of a trip's ``pickup`` or ``dropoff`` are known and non-zero."""
    lon, lat = F.col(f"{end}_longitude"), F.col(f"{end}_latitude")
    return lon.isNotNull() & lat.isNotNull() & (lon != 0.0) & (lat != 0.0)


def located_dropoffs(trips: DataFrame) -> DataFrame:
    """Trips whose drop-off longitude and latitude are both known and both non-zero."""
    kept = trips.filter(is_located("dropoff"))
    return kept.select("medallion", "dropoff_datetime", "dropoff_longitude", "dropoff_latitude")
