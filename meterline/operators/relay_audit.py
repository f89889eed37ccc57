"""Relay records that no post explains, and posts that the relay lost.

A record and a post match if they name the same author and follower count at most a minute
apart. Times are cut into blocks of that minute: two events of one block always match, and of
the neighbouring blocks only the last and first event matter. So every event is compared with
one row of facts about the other kind, never with each post of a busy author.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions.times import epoch_micros

RECORD, POST = "record", "post"
EVENT_SCHEMA = "kind string, source_id bigint, received_at timestamp_ntz, screen_name string, followers bigint"
EVENT = [field.split()[0] for field in EVENT_SCHEMA.split(", ")]
TOLERANCE_US = 60_000_000


def as_events(rows: DataFrame, kind: str, id_col: str) -> DataFrame:
    """Records or posts in the form that the audit compares."""
    return rows.select(F.lit(kind).alias("kind"), F.col(id_col).alias("source_id"), "received_at", "screen_name", "followers")


def matched(events: DataFrame, others: DataFrame, tolerance_us: int = TOLERANCE_US) -> DataFrame:
    """The ``events`` that match one of ``others`` of the other kind; repeated events stay."""
    key, at = ["kind", "screen_name", "followers", "_block"], epoch_micros(F.col("received_at"))
    timed = lambda rows: rows.withColumn("_at", at).withColumn("_block", F.floor(F.col("_at") / tolerance_us))
    ends = timed(others).withColumn("kind", F.when(F.col("kind") == POST, RECORD).otherwise(POST)).groupBy(*key).agg(
        F.min("_at").alias("_first"), F.max("_at").alias("_last"))
    steps = F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1)))
    facts = ends.withColumn("_step", steps).withColumn("_block", F.col("_block") + F.col("_step")).groupBy(*key).agg(
        F.max(F.when(F.col("_step") == 1, F.col("_last"))).alias("_before"),
        F.min(F.when(F.col("_step") == -1, F.col("_first"))).alias("_after"), F.max(F.col("_step") == 0).alias("_same"))
    near = F.col("_same") | (F.col("_at") - F.col("_before") <= tolerance_us) | (F.col("_after") - F.col("_at") <= tolerance_us)
    return timed(events).join(facts, key).where(near).select(*EVENT)


def findings(events: DataFrame, explained: DataFrame) -> DataFrame:
    """Events that are not in ``explained``: records as ``no_post``, posts as ``no_record``."""
    same = [events[name].eqNullSafe(explained[name]) for name in EVENT]
    finding = F.when(F.col("kind") == RECORD, "no_post").otherwise("no_record")
    return events.join(explained, same, "left_anti").select(finding.alias("finding"), *EVENT[1:])
