"""Writers for job outputs.

Outputs go to a folder named by the caller. Writers never overwrite: an existing folder
is an error, so a job cannot silently remove data that it did not create.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.session import new_run_dir


def write_lines(df: DataFrame, line: str | Column, path: str) -> None:
    """Write one text line per row as part files under ``path``."""
    column = F.col(line) if isinstance(line, str) else line
    df.select(column.alias("value")).write.mode("errorifexists").text(path)


def write_tsv(df: DataFrame, key: str, value_text: Column, path: str) -> None:
    """Write ``key TAB value`` lines, the fleet programs' key/value output format."""
    write_lines(df, F.concat(F.col(key), F.lit("\t"), value_text), path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a Parquet table under ``path``."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written as Parquet under ``spark.checkpoint.dir`` and read back.

    It is computed once however often it is used, its lineage ends there, and no lost
    executor can take it along."""
    path = new_run_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def write_report(df: DataFrame, fields: list[Column], path: str, sep: str = " , ") -> None:
    """Write report lines made of ``fields`` joined by ``sep``."""
    write_lines(df, F.concat_ws(sep, *[f.cast("string") for f in fields]), path)
