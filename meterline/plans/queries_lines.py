"""Raw trip-line queries over the ``trip_lines`` table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.operators import trip_lines
from meterline.session import new_run_dir
from meterline.sources.sinks import write_table
from meterline.sources.tables import read_trip_lines, table_path


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_trip_lines(spark, table_path(data_dir, "trip_lines"))


def trip_line_field_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per field count."""
    return trip_lines.trip_line_field_counts(_lines(spark, data_dir))


def parse_trip_lines_zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed fields as the fleet programs read them."""
    return trip_lines.parse_zero_fill(_lines(spark, data_dir))


def parse_trip_lines_null_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 17 typed columns, written as a table and read back."""
    out = new_run_dir(spark, "typed-trips")
    write_table(trip_lines.parse_null_policy(_lines(spark, data_dir)), out)
    return spark.read.parquet(out)


def trip_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines the geo jobs reject, written as a quarantine table and read back."""
    out = new_run_dir(spark, "trip-line-quarantine")
    write_table(trip_lines.trip_line_quarantine(_lines(spark, data_dir)), out)
    return spark.read.parquet(out)


def complete_trip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with exactly 17 fields."""
    return trip_lines.complete_trip_lines(_lines(spark, data_dir))


def located_trip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines the geo jobs accept, with drop-off time and position."""
    return trip_lines.located_trip_lines(_lines(spark, data_dir))


def trip_line_parse_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per numeric field, how often the zero-fill and null-policy parses of a line disagree."""
    return trip_lines.parse_agreement(_lines(spark, data_dir))

