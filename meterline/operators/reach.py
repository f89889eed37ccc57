"""Follower reach of post authors over sliding windows on arrival time.

Windows are ``[s, s + length)`` with ``s`` a multiple of ``slide`` since the epoch, so
every record lies in exactly ``length / slide`` windows (15 for 300 s / 20 s). Records
are first summed per author and slide-sized bucket; only those bucket sums fan out to
the windows, so the 15-fold expansion applies to pre-aggregated rows, never to raw posts.

Running totals add up the reach of every closed window, so each record counts once per
window that holds it. Closed-form multiplicities give those totals without expanding
records to windows at all.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.functions.times import epoch_micros, from_epoch_micros
from meterline.operators.ranking import top_k, top_k_timeline

WINDOW_SECONDS = 300
SLIDE_SECONDS = 20
MICROS = 1_000_000


def _windows_per_record(length_s: int, slide_s: int) -> int:
    if length_s <= 0 or slide_s <= 0 or length_s % slide_s:
        raise ValueError("window length must be a positive multiple of the slide")
    return length_s // slide_s


def _bucket_start(ts: Column, slide_s: int) -> Column:
    """Epoch microseconds of the slide-aligned bucket holding ``ts``."""
    micros = epoch_micros(ts)
    return micros - F.pmod(micros, F.lit(slide_s * MICROS))


def _slide_micros(at: dt.datetime, slide_s: int) -> int:
    micros = int((at - dt.datetime(1970, 1, 1)).total_seconds()) * MICROS + at.microsecond
    if micros % (slide_s * MICROS):
        raise ValueError(f"{at} is not a multiple of {slide_s} s")
    return micros


def bucket_sums(records: DataFrame, slide_s: int = SLIDE_SECONDS, time_col: str = "received_at"
                ) -> DataFrame:
    """Followers summed per author and slide bucket: ``screen_name, bucket_us, followers``."""
    return (records.groupBy("screen_name", _bucket_start(F.col(time_col), slide_s).alias("bucket_us"))
            .agg(F.sum("followers").alias("followers")))


def _window_rows(buckets: DataFrame, length_s: int, slide_s: int) -> DataFrame:
    per = _windows_per_record(length_s, slide_s)
    starts = F.transform(F.sequence(F.lit(0), F.lit(per - 1)),
                         lambda j: F.col("bucket_us") - j.cast("long") * F.lit(slide_s * MICROS))
    fanned = buckets.select("screen_name", "followers", F.explode(starts).alias("start_us"))
    return fanned.groupBy("start_us", "screen_name").agg(F.sum("followers").alias("reach"))


def windowed_reach(records: DataFrame, length_s: int = WINDOW_SECONDS,
                   slide_s: int = SLIDE_SECONDS, time_col: str = "received_at") -> DataFrame:
    """Reach (sum of followers, one addend per record) per author and sliding window."""
    windows = _window_rows(bucket_sums(records, slide_s, time_col), length_s, slide_s)
    return windows.select(
        from_epoch_micros(F.col("start_us")).alias("window_start"),
        from_epoch_micros(F.col("start_us") + F.lit(length_s * MICROS)).alias("window_end"),
        "screen_name", F.col("reach").cast("long").alias("reach"))


def author_reach_once(records: DataFrame) -> DataFrame:
    """Per author, the plain sum of followers with each record counted once."""
    return records.groupBy("screen_name").agg(F.sum("followers").cast("long").alias("total"))


def running_reach(records: DataFrame, length_s: int = WINDOW_SECONDS,
                  slide_s: int = SLIDE_SECONDS, accumulate: str = "windows") -> DataFrame:
    """Per author, the running total of all window reaches.

    ``accumulate='windows'`` sums every window's reach, so each record counts once per
    window it falls in (``length / slide`` times). ``accumulate='posts'`` counts each once.
    """
    once = author_reach_once(records)
    if accumulate == "posts":
        return once
    if accumulate != "windows":
        raise ValueError("accumulate must be 'windows' or 'posts'")
    per = _windows_per_record(length_s, slide_s)
    return once.select("screen_name", (F.col("total") * F.lit(per)).cast("long").alias("total"))


def running_reach_as_of(records: DataFrame, as_of: dt.datetime, length_s: int = WINDOW_SECONDS,
                        slide_s: int = SLIDE_SECONDS, time_col: str = "received_at") -> DataFrame:
    """Running reach per author as published at slide boundary ``as_of``.

    Only windows ending at or before ``as_of`` count: a record at ``t < as_of`` counts
    ``min(length / slide, (as_of - floor_slide(t)) / slide)`` times.
    """
    per = _windows_per_record(length_s, slide_s)
    end_us = _slide_micros(as_of, slide_s)
    before = records.filter(epoch_micros(F.col(time_col)) < F.lit(end_us))
    buckets = bucket_sums(before, slide_s, time_col)
    times = F.least(F.lit(per).cast("long"),
                    ((F.lit(end_us) - F.col("bucket_us")) / F.lit(slide_s * MICROS)).cast("long"))
    return (buckets.groupBy("screen_name").agg(F.sum(F.col("followers") * times).alias("total"))
            .select("screen_name", F.col("total").cast("long").alias("total")))


def reach_leaderboard(totals: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` highest totals, ties by author; 1-based rank."""
    return top_k(totals, k, [F.desc("total"), F.asc("screen_name")])


def slide_span(records: DataFrame, length_s: int = WINDOW_SECONDS, slide_s: int = SLIDE_SECONDS,
               time_col: str = "received_at") -> tuple[int, int] | None:
    """First and last slide index (window end / slide) of windows holding a record.

    Runs one small aggregation and returns two integers, or None without records.
    """
    per = _windows_per_record(length_s, slide_s)
    bucket = _bucket_start(F.col(time_col), slide_s) / F.lit(slide_s * MICROS)
    row = records.agg(F.min(bucket).alias("lo"), F.max(bucket).alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]) + 1, int(row["hi"]) + per


def window_changes(records: DataFrame, length_s: int = WINDOW_SECONDS,
                   slide_s: int = SLIDE_SECONDS, time_col: str = "received_at") -> DataFrame:
    """Each window's reach as a change of its author's running total at the window's end.

    Returns ``screen_name, step, delta`` with ``step`` = window end / slide.
    """
    windows = _window_rows(bucket_sums(records, slide_s, time_col), length_s, slide_s)
    step = ((F.col("start_us") + F.lit(length_s * MICROS)) / F.lit(slide_s * MICROS)).cast("long")
    return windows.select("screen_name", step.alias("step"), F.col("reach").alias("delta"))


def leaderboard_history(records: DataFrame, k: int = 20, length_s: int = WINDOW_SECONDS,
                        slide_s: int = SLIDE_SECONDS, time_col: str = "received_at",
                        since_us: int | None = None, until_us: int | None = None) -> DataFrame:
    """Every top-``k`` leaderboard published at a slide, from the first to the last window end.

    At each boundary the totals are those of :func:`running_reach_as_of`. Computed as a
    top-k timeline over the per-window changes of each author's total. ``since_us`` (epoch
    microseconds) leaves out earlier boards; what their windows hold counts from there on.
    ``until_us`` is the slide of the last board, instead of the last window end.
    """
    span = slide_span(records, length_s, slide_s, time_col)
    if span is None:
        return records.sparkSession.createDataFrame(
            [], "slide_end timestamp_ntz, rank int, screen_name string, total bigint")
    changes = window_changes(records, length_s, slide_s, time_col)
    if until_us is not None:
        span = span[0], until_us // (slide_s * MICROS)
    if since_us is not None:
        span = max(span[0], since_us // (slide_s * MICROS)), span[1]
        changes = changes.groupBy("screen_name", F.greatest("step", F.lit(span[0])).alias("step")).agg(
            F.sum("delta").alias("delta"))
    boards = top_k_timeline(changes, "screen_name", span[0], span[1], k)
    return boards.select(
        from_epoch_micros(F.col("step") * F.lit(slide_s * MICROS)).alias("slide_end"),
        "rank", "screen_name", F.col("value").alias("total"))


def leaderboard_churn(boards: DataFrame, slide_s: int = SLIDE_SECONDS) -> DataFrame:
    """Per published slide, the authors who entered and left the board since the slide before.

    ``boards`` holds ``slide_end, screen_name`` rows of consecutive published boards (as
    :func:`leaderboard_history` returns them). The first slide compares against an empty
    board. Returns ``slide_end, n_entered, n_exited, entered, exited`` with sorted name lists.
    Each board is tagged once as "now" at its slide and once as "before" at the next
    slide; one aggregate per (slide, author) and one per slide compare them, with no join.
    """
    step = F.lit(slide_s * MICROS)
    now = boards.select("slide_end", "screen_name", F.lit(True).alias("now"),
                        F.lit(False).alias("before"))
    before = boards.select(
        from_epoch_micros(epoch_micros(F.col("slide_end")) + step).alias("slide_end"),
        "screen_name", F.lit(False).alias("now"), F.lit(True).alias("before"))
    tagged = now.unionByName(before).groupBy("slide_end", "screen_name").agg(
        F.max("now").alias("now"), F.max("before").alias("before"))
    entered = F.col("now") & ~F.col("before")
    exited = F.col("before") & ~F.col("now")
    per_slide = tagged.groupBy("slide_end").agg(
        F.max("now").alias("published"),
        F.count_if(entered).alias("n_entered"),
        F.count_if(exited).alias("n_exited"),
        F.array_sort(F.collect_list(F.when(entered, F.col("screen_name")))).alias("entered"),
        F.array_sort(F.collect_list(F.when(exited, F.col("screen_name")))).alias("exited"),
    )
    # The slide after the last board holds only "before" rows: it was never published.
    return per_slide.filter("published").select("slide_end", "n_entered", "n_exited", "entered",
                                                 "exited")

