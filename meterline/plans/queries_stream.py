"""Streaming jobs run over a folder of tables: each consumes the whole input as a stream
(checkpointed under the session's shared folder) and returns its final table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators.posts import trending_hashtags
from meterline.session import new_run_dir
from meterline.sources.tables import table_path
from meterline.streaming import reach as reach_streams
from meterline.streaming import shifts


def stream_parse_post_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay records parsed from the relay stream."""
    return reach_streams.capture_records(spark, table_path(data_dir, "relay_lines"),
                                         new_run_dir(spark, "relay-records"))


def _consumed(spark: SparkSession, data_dir: str, name: str, **wanted) -> str:
    out_dir = new_run_dir(spark, name)
    reach_streams.consume(spark, table_path(data_dir, "relay_lines"), out_dir, **wanted)
    return out_dir


def stream_windowed_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding windows of the relay stream, each emitted once after its end."""
    return reach_streams.read_windows(spark, _consumed(spark, data_dir, "relay-windows", windows=True))


def stream_running_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-author running totals kept by the relay stream."""
    return reach_streams.read_totals(spark, _consumed(spark, data_dir, "relay-totals"))


def running_reach_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals table built by merging closed windows batch by batch, in order of their end."""
    out_dir = _consumed(spark, data_dir, "relay-merge", windows=True)
    return reach_streams.merge_windows(spark, reach_streams.read_windows(spark, out_dir), out_dir)


def reach_leaderboard_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last of the boards that the live leaderboard job publishes, one at every slide."""
    boards = reach_streams.read_boards(spark, _consumed(spark, data_dir, "relay-leaderboard", boards=20))
    last = boards.agg(F.max("slide_end").alias("slide_end"))
    return boards.join(F.broadcast(last), "slide_end").select("rank", "screen_name", "total")


def shift_log_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log of driver shifts once all raw trip lines are in."""
    lines = shifts.line_stream(spark, table_path(data_dir, "trip_lines"))
    return shifts.run_shift_log(lines, new_run_dir(spark, "shift-log"))
