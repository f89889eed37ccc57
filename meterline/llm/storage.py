"""Intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterline.session import new_run_dir


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written as Parquet under ``spark.checkpoint.dir`` and read back.

    It is computed once however often it is used, its lineage ends there, and no lost
    executor can take it along."""
    path = new_run_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
