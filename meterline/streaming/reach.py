"""Streaming follower reach: relay lines in, and while they arrive, closed windows, running
totals and the leaderboard of every slide out.

Each micro-batch appends its sums of followers per author and 20-second step to a table. A
window is a run of whole steps, so everything else follows exactly from these sums:

* Now and then all sums so far are merged into one table, the state of the stream: per
  author the steps of the last hour and one total of all older ones. A batch reads that
  table and the few batches after it, never the whole history.
* Boards are published up to the last slide that input time has reached. A record may come
  however late; the boards from its slide on are then published anew.
* A window is emitted once, when input time has passed its end. Records that come later for
  an emitted window go to a table of their own, from which exact windows can be had.

The tables count each micro-batch once, so a stopped job resumes without loss or repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.times import epoch_micros, from_epoch_micros
from meterline.operators import reach
from meterline.operators.posts import extract_posts, parse_post_lines, track_keywords
from meterline.sources.tables import RELAY_LINES_SCHEMA, stream_source_path
from meterline.streaming.batches import BatchTable

RECORD_SCHEMA = "seq bigint, received_at timestamp_ntz, screen_name string, followers bigint"
SUM_SCHEMA = "screen_name string, bucket_us bigint, followers bigint"
BOARD_SCHEMA = "slide_end timestamp_ntz, rank int, screen_name string, total bigint"
WINDOW_SCHEMA = "window_start timestamp_ntz, window_end timestamp_ntz, screen_name string, reach bigint"

SLIDE_US = reach.SLIDE_SECONDS * reach.MICROS
WINDOW_US = reach.WINDOW_SECONDS * reach.MICROS
#: Steps this far behind the newest one keep their own sums in the state.
KEPT_US = 3600 * reach.MICROS
#: Batches from one merge of the sums to the next.
MERGE_EVERY = 60


def relay_stream(spark: SparkSession, relay_path: str, max_files: int | None = None) -> DataFrame:
    """Relay lines of a folder as a stream; ``max_files`` bounds the files of a micro-batch."""
    reader = spark.readStream.schema(RELAY_LINES_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_source_path(relay_path))


def capture_records(spark: SparkSession, relay_path: str, out_dir: str,
                    max_files: int | None = None) -> DataFrame:
    """Consume the available relay lines into the table ``out_dir/records`` and return it."""
    records = parse_post_lines(relay_stream(spark, relay_path, max_files))
    (records.writeStream.format("parquet").outputMode("append").option("path", f"{out_dir}/records")
     .option("checkpointLocation", f"{out_dir}/_checkpoints/records")
     .trigger(availableNow=True).start().awaitTermination())
    return spark.read.schema(RECORD_SCHEMA).parquet(f"{out_dir}/records")


class ReachTables:
    """The tables of one stream under ``out_dir``. Boards and windows are numbered ``2n`` for
    micro-batch ``n`` and ``2n + 1`` for what is published when the stream stops after it."""

    def __init__(self, spark: SparkSession, out_dir: str):
        table = lambda name, schema: BatchTable(spark, f"{out_dir}/{name}", schema)
        self.sums = table("sums", SUM_SCHEMA)
        self.states = table("states", f"{SUM_SCHEMA}, mark_us bigint")
        self.boards = table("boards", BOARD_SCHEMA)
        self.windows = table("windows", WINDOW_SCHEMA)
        self.late = table("late", f"{SUM_SCHEMA}, closed_us bigint")
        self.marks: dict[int, int] = {}

    def _mark(self, batch: int) -> int:
        """Start of the first step that the state after ``batch`` keeps apart."""
        if batch not in self.marks:
            self.marks[batch] = self.states.read(only=batch).agg(F.max("mark_us")).first()[0]
        return self.marks[batch]

    def _sums(self, since_us: int | None = None) -> DataFrame:
        """Sums that give exact totals, and also exact windows and boards from ``since_us`` on."""
        fits = (b for b in sorted(self.states.runs, reverse=True) if since_us is None or self._mark(b) + WINDOW_US <= since_us)
        state = next(fits, None)
        later = self.sums.read(after=state).drop("batch")
        return later if state is None else later.unionByName(self.states.read(only=state).drop("batch", "mark_us"))

    def records(self, since_us: int | None = None) -> DataFrame:
        """:meth:`_sums` in the form of records: a step's followers as of its start."""
        return self._sums(since_us).select("screen_name", "followers", from_epoch_micros(F.col("bucket_us")).alias("received_at"))

    def add(self, records: DataFrame, batch: int) -> None:
        """Count a micro-batch of ``screen_name, followers, received_at``."""
        self.sums.write(reach.bucket_sums(records), batch)

    def merge(self, batch: int) -> None:
        """Store the state as of ``batch``."""
        sums = self._sums()
        newest = sums.agg(F.max("bucket_us")).first()[0]
        if newest is None:
            return
        before = self.states.newest(before=batch)
        mark = max(newest - KEPT_US, 0 if before is None else self._mark(before))
        step = F.greatest("bucket_us", F.lit(mark - SLIDE_US)).alias("bucket_us")
        merged = sums.groupBy("screen_name", step).agg(F.sum("followers").alias("followers"))
        self.states.write(merged.withColumn("mark_us", F.lit(mark)), batch)
        self.marks[batch] = mark

    def publish_boards(self, number: int, k: int, final: bool = False) -> None:
        """Publish the top ``k`` at every slide that is new or changed: up to the newest step, or
        with ``final`` up to the end of the last window."""
        last = self.boards.newest(before=number)
        after = None if last is None else last // 2
        first, newest = self.sums.read(after=after).agg(F.min("bucket_us"), F.max("bucket_us")).first()
        published = None if last is None else self._newest_time(self.boards.read(only=last), "slide_end")
        if final:
            newest = self._sums().agg(F.max("bucket_us")).first()[0]
        if newest is None:
            return
        upto = max(newest + (WINDOW_US if final else 0), published or 0)
        since = min(t + SLIDE_US for t in (first, published) if t is not None)
        if since <= upto:
            boards = reach.leaderboard_history(self.records(since), k, since_us=since, until_us=upto)
            self.boards.write(boards, number)

    def emit_windows(self, number: int, final: bool = False) -> None:
        """Emit the windows that end by the newest step, or with ``final`` all, and were not emitted
        before; keep this batch's sums for emitted windows as late ones."""
        last = self.windows.newest(before=number)
        closed = None if last is None else self._newest_time(self.windows.read(only=last), "window_end")
        if closed is not None and not final:
            late = self.sums.read(only=number // 2).drop("batch").where(F.col("bucket_us") < closed)
            self.late.write(late.withColumn("closed_us", F.lit(closed)), number)
        newest = self._sums().agg(F.max("bucket_us")).first()[0]
        if newest is None:
            return
        end = epoch_micros(F.col("window_end"))
        since = None if closed is None else closed + SLIDE_US
        windows = reach.windowed_reach(self.records(since) if since else self.records(0))
        due = windows.where((end > F.lit(closed or 0)) & (end <= F.lit(newest + (WINDOW_US if final else 0))))
        if not due.isEmpty():
            self.windows.write(due, number)

    def _newest_time(self, rows: DataFrame, column: str) -> int | None:
        return rows.agg(F.max(epoch_micros(F.col(column)))).first()[0]


class ReachStream:
    """A running query that keeps reach tables. ``boards`` is the size of the leaderboard published
    at every slide (0: none), ``windows`` whether closed windows are emitted, and ``show`` how
    many ranks of the newest board are printed after a micro-batch."""

    def __init__(self, records: DataFrame, out_dir: str, boards: int = 0, windows: bool = False, show: int = 0,
                 processing_time: str | None = None):
        self.tables = ReachTables(records.sparkSession, out_dir)
        self.k, self.windows, self.show = max(boards, show), windows, show
        writer = (records.select("screen_name", "followers", "received_at").writeStream.foreachBatch(self._take)
                  .option("checkpointLocation", f"{out_dir}/_checkpoints/sums"))
        self.query = (writer.trigger(processingTime=processing_time) if processing_time
                      else writer.trigger(availableNow=True)).start()

    def _take(self, records: DataFrame, batch: int) -> None:
        self.tables.add(records, batch)
        self._publish(2 * batch)
        if batch % MERGE_EVERY == MERGE_EVERY - 1:
            self.tables.merge(batch)

    def _publish(self, number: int, final: bool = False) -> None:
        if self.k:
            self.tables.publish_boards(number, self.k, final)
        if self.windows:
            self.tables.emit_windows(number, final)
        if self.show and self.tables.boards.runs:
            board = self.tables.boards.read(only=self.tables.boards.newest())
            newest = board.agg(F.max("slide_end")).first()[0]
            board.where((F.col("slide_end") == F.lit(newest)) & (F.col("rank") <= self.show)).drop("batch").orderBy(
                "rank").show(self.show, truncate=False)

    def finish(self, timeout_s: float | None = None) -> None:
        """Wait for the end of input, or stop when the time is up; then publish what is left."""
        try:
            if timeout_s is None:
                self.query.awaitTermination()
            else:
                self.query.awaitTermination(timeout_s)
        finally:
            self.query.stop()
        if self.tables.sums.runs:
            self._publish(2 * self.tables.sums.newest() + 1, final=True)


def keyword_records(feed: DataFrame, keywords: list[str] | None = None) -> DataFrame:
    """Author and followers of each post in a feed of JSON payloads that mentions a keyword."""
    return track_keywords(extract_posts(feed), keywords).select("screen_name", "followers", "received_at")


def run_keyword_boards(feed: DataFrame, out_dir: str, timeout_s: float = 72_000, k: int = 20,
                       processing_time: str = "20 seconds") -> None:
    """Publish the top ``k`` keyword authors at every slide until the time is up. ``feed`` comes
    from any streaming source with the columns of the post feed; running it again resumes it."""
    ReachStream(keyword_records(feed), out_dir, boards=k, processing_time=processing_time).finish(timeout_s)


def run_live(lines: DataFrame, out_dir: str, timeout_s: float, processing_time: str = "20 seconds",
             show: int = 20) -> None:
    """Publish and print the leaderboard of a stream of relay lines until the time is up; running it
    again resumes it. ``lines`` comes from any source with the columns of the relay table."""
    ReachStream(parse_post_lines(lines), out_dir, boards=20, show=show, processing_time=processing_time).finish(timeout_s)


def consume(spark: SparkSession, relay_path: str, out_dir: str, max_files: int | None = None, boards: int = 0,
            windows: bool = False, show: int = 0) -> None:
    """Take in the relay lines that are available and not yet counted."""
    records = parse_post_lines(relay_stream(spark, relay_path, max_files))
    ReachStream(records, out_dir, boards, windows, show).finish()


def read_boards(spark: SparkSession, out_dir: str) -> DataFrame:
    """The board of each slide as last published."""
    boards = ReachTables(spark, out_dir).boards.read()
    newest = boards.groupBy("slide_end").agg(F.max("batch").alias("batch"))
    return boards.join(newest, ["slide_end", "batch"], "left_semi").drop("batch")


def read_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Running reach per author over everything that has arrived."""
    return reach.running_reach(ReachTables(spark, out_dir).records())


def read_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The windows as emitted. None is ever revised."""
    return ReachTables(spark, out_dir).windows.read().drop("batch")


def read_late_sums(spark: SparkSession, out_dir: str) -> DataFrame:
    """Followers that came after windows holding them had been emitted: ``screen_name, bucket_us,
    followers, closed_us``, the last being the end of the newest window emitted by then."""
    return ReachTables(spark, out_dir).late.read().drop("batch")


def read_exact_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The emitted windows with all late records added."""
    late = read_late_sums(spark, out_dir)
    starts = F.explode(F.sequence(F.col("bucket_us") - WINDOW_US + SLIDE_US, F.col("bucket_us"), F.lit(SLIDE_US)))
    missed = late.withColumn("start", starts).where(F.col("start") + WINDOW_US <= F.col("closed_us")).select(
        from_epoch_micros(F.col("start")).alias("window_start"),
        from_epoch_micros(F.col("start") + WINDOW_US).alias("window_end"), "screen_name", F.col("followers").alias("reach"))
    return read_windows(spark, out_dir).unionByName(missed).groupBy("window_start", "window_end", "screen_name").agg(
        F.sum("reach").alias("reach"))


def merge_windows(spark: SparkSession, windows: DataFrame, out_dir: str, batches: int = 4) -> DataFrame:
    """Totals per author from windows that arrive in ``batches`` spans of their end time, the earliest
    first. A span adds its authors' reach to the table; one that comes again changes nothing."""
    table = BatchTable(spark, f"{out_dir}/totals", "screen_name string, total bigint")
    first, last = windows.agg(F.min("window_end"), F.max("window_end")).first()
    for i in range(batches if first is not None else 0):
        start, end = first + (last - first) * i / batches, first + (last - first) * (i + 1) / batches
        after = F.col("window_end") > F.lit(start) if i else F.lit(True)
        span = windows.where(after & (F.col("window_end") <= F.lit(end)))
        table.write(span.groupBy("screen_name").agg(F.sum("reach").alias("total")), i)
    return table.read().groupBy("screen_name").agg(F.sum("total").alias("total"))
