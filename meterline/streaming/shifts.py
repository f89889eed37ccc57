"""A log of driver shifts kept up to date while raw trip lines arrive, in any order.

Each micro-batch merges its trips with the shifts that they touch and writes what changed. A
shift is known by its driver and start: the newest row counts, and one without trips says that
the shift has become part of an earlier one. Earlier rows are read for the stretch of time that
the batch covers only. Nothing is lost as late.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators.journeys import merge_shifts, trips_as_shifts
from meterline.operators.trip_lines import load_lines
from meterline.sources.tables import TRIP_LINES_SCHEMA, stream_source_path
from meterline.streaming.batches import BatchTable, run_batches

SHIFT_SCHEMA = ("hack_license string, shift_start timestamp_ntz, shift_end timestamp_ntz, n_trips bigint, "
                "total_amount decimal(22,2)")
KEYS = ["hack_license", "shift_start"]


def _newest(rows: DataFrame) -> DataFrame:
    last = rows.groupBy(*KEYS).agg(F.max(F.struct("batch", "shift_end", "n_trips", "total_amount")).alias("last"))
    return last.select(*KEYS, "last.shift_end", "last.n_trips", "last.total_amount").where("n_trips > 0")


class ShiftLog:
    """The log's tables under ``out_dir``."""

    def __init__(self, spark: SparkSession, out_dir: str, gap_minutes: int = 60):
        self.gap_minutes = gap_minutes
        self.arrived = BatchTable(spark, f"{out_dir}/arrived", SHIFT_SCHEMA)
        self.changes = BatchTable(spark, f"{out_dir}/changes", SHIFT_SCHEMA)

    def add(self, lines: DataFrame, batch: int) -> None:
        trips = trips_as_shifts(load_lines(lines).where("status <> 'skipped'"))
        self.arrived.write(merge_shifts(trips, self.gap_minutes), batch)
        new = self.arrived.read(only=batch).drop("batch")
        first, last = new.agg(F.min("shift_start"), F.max("shift_end")).first()
        if first is None:
            self.changes.write(new, batch)  # an earlier attempt at this batch counts no more
            return
        gap = dt.timedelta(minutes=self.gap_minutes)
        near = (F.col("shift_end") >= F.lit(first - gap)) & (F.col("shift_start") <= F.lit(last + gap))
        earlier = self.changes.read().where((F.col("batch") != batch) & near)
        old = _newest(earlier.join(new, "hack_license", "left_semi"))
        merged = merge_shifts(new.unionByName(old), self.gap_minutes)
        # Old and merged shifts meet by driver and start: those without a merged one are gone, and
        # those that took in a trip have more trips than before.
        found = F.struct("shift_end", "n_trips", "total_amount")
        both = merged.select(*KEYS, found.alias("now")).unionByName(
            old.select(*KEYS, found.alias("before")), allowMissingColumns=True)
        changed = both.groupBy(*KEYS).agg(F.max("now").alias("now"), F.max("before").alias("before")).where(
            "before is null or now is null or now.n_trips <> before.n_trips")
        self.changes.write(changed.select(
            *KEYS, F.coalesce("now.shift_end", "before.shift_end").alias("shift_end"),
            F.coalesce("now.n_trips", F.lit(0)).alias("n_trips"),
            F.coalesce("now.total_amount", F.lit(0)).cast("decimal(22,2)").alias("total_amount")).sort("shift_start"), batch)

    def shifts(self) -> DataFrame:
        """``hack_license, shift_start, shift_end, n_trips, total_amount`` of every shift so far."""
        return _newest(self.changes.read())


def line_stream(spark: SparkSession, lines_path: str, max_files: int | None = None) -> DataFrame:
    """Raw trip lines of a folder as a stream; ``max_files`` bounds the files of a micro-batch."""
    reader = spark.readStream.schema(TRIP_LINES_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_source_path(lines_path))


def run_shift_log(lines: DataFrame, out_dir: str, timeout_s: float | None = None,
                  processing_time: str = "20 seconds") -> DataFrame:
    """Keep the shift log of a stream of raw trip lines and return it.

    Without ``timeout_s`` this ends with the available input. Running it again resumes it."""
    log = ShiftLog(lines.sparkSession, out_dir)
    run_batches(lines, log.add, f"{out_dir}/_checkpoints/lines", timeout_s, processing_time)
    return log.shifts()
