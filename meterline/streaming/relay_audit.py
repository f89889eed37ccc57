"""The relay audit as a stream: relay records and posts in, an up-to-date list of findings out.

An event that has found its match keeps it, whatever arrives later. So each micro-batch only
adds to two tables: its events, and those events, its own or earlier ones, that it explains.
Earlier events are read for the stretch of time that the batch covers. Nothing is lost as late.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators.relay_audit import EVENT_SCHEMA, POST, RECORD, as_events, findings, matched
from meterline.streaming.batches import BatchTable, run_batches

TOLERANCE = dt.timedelta(seconds=60)


class RelayAudit:
    """The audit's tables under ``out_dir``."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.events = BatchTable(spark, f"{out_dir}/events", EVENT_SCHEMA)
        self.explained = BatchTable(spark, f"{out_dir}/explained", EVENT_SCHEMA)

    def add(self, events: DataFrame, batch: int) -> None:
        # Sorted by time, so that later batches skip the files and row groups of other times.
        self.events.write(events.sort("received_at"), batch)
        new = self.events.read(only=batch).drop("batch")
        first, last = new.agg(F.min("received_at"), F.max("received_at")).first()
        if first is None:
            return
        inside = F.col("received_at").between(F.lit(first - TOLERANCE), F.lit(last + TOLERANCE))
        old = self.events.read().where((F.col("batch") != batch) & inside).drop("batch")
        self.explained.write(matched(new, new.unionByName(old)).unionByName(matched(old, new)), batch)

    def findings(self) -> DataFrame:
        """``finding, source_id, received_at, screen_name, followers`` of every event without a match
        so far."""
        return findings(self.events.read().drop("batch"), self.explained.read().drop("batch").distinct())


def run_audit(records: DataFrame, posts: DataFrame, out_dir: str, timeout_s: float | None = None,
              processing_time: str = "20 seconds") -> DataFrame:
    """Audit two streams, of relay records (``seq``) and posts (``msg_id``), and return the findings.

    Without ``timeout_s`` this ends with the available input. Running it again resumes it."""
    audit = RelayAudit(records.sparkSession, out_dir)
    events = as_events(records, RECORD, "seq").unionByName(as_events(posts, POST, "msg_id"))
    run_batches(events, audit.add, f"{out_dir}/_checkpoints/events", timeout_s, processing_time)
    return audit.findings()
