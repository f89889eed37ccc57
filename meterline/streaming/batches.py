"""Tables that a stream's micro-batches append to, each batch counted once.

Every attempt at a batch writes a folder of its own, and the last attempt counts. So a
batch that is repeated after a stop changes nothing, and no file is ever replaced.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

_FOLDER = re.compile(r"/batch=(\d+)/run=(\d+)/[^/]+$")


class BatchTable:
    """Parquet rows by batch number under ``path``. Existing folders are listed once, when the
    object is made; after that it knows its own writes."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema, self.runs = spark, path, schema, {}
        try:
            files = spark.read.text(path).inputFiles()  # lists the files without reading them
        except AnalysisException:  # none yet
            files = []
        for file in files:
            if found := _FOLDER.search(file):
                batch, run = map(int, found.groups())
                self.runs[batch] = max(run, self.runs.get(batch, 0))

    def write(self, frame: DataFrame, batch: int) -> None:
        run = max(time.time_ns(), self.runs.get(batch, 0) + 1)
        frame.write.parquet(f"{self.path}/batch={batch}/run={run}")
        self.runs[batch] = run

    def newest(self, before: int | None = None) -> int | None:
        """The highest batch number, or the highest one below ``before``."""
        return max((b for b in self.runs if before is None or b < before), default=None)

    def read(self, after: int | None = None, only: int | None = None) -> DataFrame:
        """The rows with their ``batch``: all, those of later batches, or those of one."""
        chosen = [b for b in self.runs if (after is None or b > after) and (only is None or b == only)]
        paths = [f"{self.path}/batch={b}/run={self.runs[b]}" for b in sorted(chosen)]
        schema = f"{self.schema}, batch bigint"
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(f"{schema}, run bigint").option("basePath", self.path).parquet(*paths).drop("run")


def run_batches(stream: DataFrame, add: Callable[[DataFrame, int], None], checkpoint: str,
                timeout_s: float | None = None, processing_time: str = "20 seconds") -> None:
    """Hand a stream's micro-batches to ``add``. Without ``timeout_s`` this ends with the available
    input. Running it again resumes it."""
    writer = stream.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    if timeout_s is None:
        writer.trigger(availableNow=True).start().awaitTermination()
        return
    query = writer.trigger(processingTime=processing_time).start()
    try:
        query.awaitTermination(timeout_s)
    finally:
        query.stop()
