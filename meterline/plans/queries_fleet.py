"""Fleet and trip-cleaning queries over the ``taxi_trips`` table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators import cleaning, fleet, journeys, shared_rides
from meterline.operators import taxi_fleets as fleets
from meterline.session import new_run_dir
from meterline.sources.sinks import write_lines
from meterline.sources.tables import read_taxi_trips, table_path


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_taxi_trips(spark, table_path(data_dir, "taxi_trips"))


def flag_gps_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip with a flag for an all-zero position (GPS failure)."""
    return cleaning.flag_gps_errors(_trips(spark, data_dir))


def moving_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with positive duration or distance."""
    return cleaning.moving_trips(_trips(spark, data_dir))


def located_dropoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with a known, non-zero drop-off position."""
    return cleaning.located_dropoffs(_trips(spark, data_dir))


def gps_errors_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """GPS failures of moving trips per pickup hour."""
    return fleet.gps_errors_by_hour(_trips(spark, data_dir))


def gps_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """GPS failure percentage per taxi."""
    return fleet.gps_error_rate(_trips(spark, data_dir))


def worst_gps_taxis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five taxis with the highest rounded GPS failure rate."""
    return fleet.worst_gps_taxis(fleet.gps_error_rate(_trips(spark, data_dir)), 5)


def driver_earnings_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money per metered minute per driver."""
    return fleet.driver_earnings_rate(_trips(spark, data_dir))


def top_earning_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten drivers with the highest rounded earnings per minute."""
    return fleet.top_earning_drivers(fleet.driver_earnings_rate(_trips(spark, data_dir)), 10)


def driver_shift_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shifts, hours on duty and earnings rate per driver; an hour's gap ends a shift."""
    return journeys.driver_shift_hours(_trips(spark, data_dir))


def area_trip_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, typical duration and revenue from each area to each other."""
    return journeys.area_trip_flows(_trips(spark, data_dir))


def next_fare_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long taxis wait for the next fare, by area and hour of the drop-off."""
    return journeys.next_fare_waits(_trips(spark, data_dir))


def taxi_driver_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct taxi/driver pairs with their trip counts."""
    return fleet.taxi_driver_pairs(_trips(spark, data_dir))


def drivers_per_taxi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct drivers per taxi."""
    return fleet.drivers_per_taxi(_trips(spark, data_dir))


def top_taxis_by_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten taxis with the most distinct drivers."""
    return fleet.top_taxis_by_drivers(fleet.drivers_per_taxi(_trips(spark, data_dir)), 10)


def approx_drivers_per_taxi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based estimate of distinct drivers per taxi."""
    return fleet.approx_drivers_per_taxi(_trips(spark, data_dir))


def taxi_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile row per taxi."""
    return fleet.taxi_quality_profile(_trips(spark, data_dir))


def _write_and_read_lines(spark: SparkSession, lines: DataFrame, name: str) -> DataFrame:
    out = new_run_dir(spark, name)
    write_lines(lines, "line", out)
    return spark.read.text(out).select(F.col("value").alias("line"))


def gps_error_rate_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-taxi failure rates written as ``medallion TAB rate`` text, read back."""
    lines = fleet.rate_lines(fleet.gps_error_rate(_trips(spark, data_dir)), "medallion",
                             "error_pct")
    return _write_and_read_lines(spark, lines, "gps-error-rate-tsv")


def earnings_rate_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-driver earnings rates written as ``driver TAB rate`` text, read back."""
    lines = fleet.rate_lines(fleet.driver_earnings_rate(_trips(spark, data_dir)),
                             "hack_license", "per_minute")
    return _write_and_read_lines(spark, lines, "earnings-rate-tsv")


def taxi_repeat_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly repeated trip rows per taxi and their share of its rows."""
    return fleet.repeat_rows_per_taxi(_trips(spark, data_dir))


def trip_speed_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per taxi, trips faster than 100 mph by metered time and distance, and their share."""
    return fleet.speed_outliers(_trips(spark, data_dir), 100.0)


def shareable_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips that could have shared a taxi with another one, by pickup area and hour."""
    return shared_rides.shareable_rides(_trips(spark, data_dir))


def taxi_fleets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every taxi with the fleet that it shares regular drivers with."""
    return fleets.taxi_fleets(_trips(spark, data_dir))
