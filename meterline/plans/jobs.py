"""Whole jobs: read inputs from paths, compute, write results to an output folder.

Each job returns the DataFrame of its headline result, read back from what it wrote,
so the caller's plan starts from the written files rather than recomputing the job.
Output folders must not exist yet; jobs never overwrite.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from meterline.functions.numbers import decimal_text
from meterline.operators import fleet, geo, pages, positions, related_pages, retention, text, trip_lines
from meterline.sources.sinks import write_lines, write_table, write_tsv
from meterline.sources.tables import read_corpus_lines, read_poi_places, read_trip_lines


def read_scores(spark: SparkSession, path: str, key: str, value: str) -> DataFrame:
    """Read ``key TAB value`` lines back; the key is everything before the last tab."""
    # Ids may hold a carriage return, which would end a line by default.
    raw = spark.read.option("lineSep", "\n").text(path)
    return raw.select(F.regexp_extract("value", r"(?s)^(.*)\t[^\t]*\z", 1).alias(key),
                      F.substring_index("value", "\t", -1).try_cast("double").alias(value))


def hourly_gps_errors(spark: SparkSession, lines_path: str, out_dir: str) -> DataFrame:
    """GPS failures of moving trips per pickup hour, from raw lines, as ``hour TAB count``.

    Lines are parsed the zero-fill way; lines without a valid pickup time are dropped.
    """
    rows = trip_lines.parse_zero_fill(read_trip_lines(spark, lines_path))
    counts = fleet.gps_errors_by_hour(rows)
    write_tsv(counts, "hour", F.col("n_errors").cast("string"), out_dir)
    back = read_scores(spark, out_dir, "hour", "n_errors")
    return back.select(F.col("hour").cast("int"), F.col("n_errors").cast("long"))


def taxi_gps_errors(spark: SparkSession, lines_path: str, out_dir: str, k: int = 5) -> DataFrame:
    """GPS failure rate per taxi written to ``rates/``; the ``k`` worst, read back from
    that output, written to ``top/``."""
    rows = trip_lines.parse_zero_fill(read_trip_lines(spark, lines_path))
    rates = fleet.gps_error_rate(rows)
    write_tsv(rates, "medallion", decimal_text(F.col("error_pct")), f"{out_dir}/rates")
    worst = fleet.worst_gps_taxis(read_scores(spark, f"{out_dir}/rates", "medallion",
                                              "error_pct"), k)
    write_tsv(worst, "medallion", decimal_text(F.col("error_pct")), f"{out_dir}/top")
    return worst


def driver_earnings(spark: SparkSession, lines_path: str, out_dir: str, k: int = 10) -> DataFrame:
    """Earnings per minute per driver written to ``rates/``; the ``k`` best to ``top/``.

    Lines without a driver field are dropped. Parsed amounts are summed as exact decimals;
    one of 10^18 or more adds nothing.
    """
    rows = trip_lines.parse_zero_fill(read_trip_lines(spark, lines_path))
    rows = rows.filter(F.col("hack_license").isNotNull()).withColumn(
        "total_amount", F.col("total_amount").try_cast("decimal(28,10)"))
    rates = fleet.driver_earnings_rate(rows)
    write_tsv(rates, "hack_license", decimal_text(F.col("per_minute")), f"{out_dir}/rates")
    best = fleet.top_earning_drivers(read_scores(spark, f"{out_dir}/rates", "hack_license",
                                                 "per_minute"), k)
    write_tsv(best, "hack_license", decimal_text(F.col("per_minute")), f"{out_dir}/top")
    return best


def top_taxis_by_drivers(spark: SparkSession, lines_path: str, k: int = 10,
                         show: bool = True) -> DataFrame:
    """The ``k`` taxis with the most distinct drivers over complete 17-field lines.

    Prints the ``k`` rows as ``taxi , count`` when ``show`` is set.
    """
    complete = trip_lines.complete_trip_lines(read_trip_lines(spark, lines_path))
    best = fleet.top_taxis_by_drivers(fleet.drivers_per_taxi(complete), k)
    if show:
        for row in best.orderBy("rank").collect():
            print(f"{row['medallion']} , {row['n_drivers']}")
    return best


def _located_trips(spark: SparkSession, lines_path: str) -> DataFrame:
    located = trip_lines.located_trip_lines(read_trip_lines(spark, lines_path))
    return located.filter(F.col("dropoff_datetime").isNotNull())


def weekly_hotspots(spark: SparkSession, lines_path: str, poi_path: str, out_dir: str,
                    k: int = 20) -> DataFrame:
    """Sunday and Monday-to-Saturday 11:30 hotspots: report lines in ``Sunday/`` and
    ``Weekday/``, the ranked cells in ``table/``."""
    trips = _located_trips(spark, lines_path)
    index = geo.poi_cell_index(read_poi_places(spark, poi_path))
    write_table(geo.weekly_hotspots(trips, index, k=k), f"{out_dir}/table")
    saved = spark.read.parquet(f"{out_dir}/table")
    for group in ("Sunday", "Weekday"):
        rows = saved.filter(F.col("day_group") == group)
        write_lines(rows, geo.hotspot_line(rows), f"{out_dir}/{group}")
    return saved


def dropoff_surges(spark: SparkSession, lines_path: str, poi_path: str, out_dir: str,
                   k: int = 20) -> DataFrame:
    """The ``k`` cell-hours with the highest drop-offs relative to their date-hour mean:
    ranked rows in ``table/``, report lines in ``report/``."""
    trips = _located_trips(spark, lines_path)
    index = geo.poi_cell_index(read_poi_places(spark, poi_path))
    surges = geo.dropoff_surges(geo.cell_hour_dropoffs(trips, index), k, "date_hour")
    write_table(surges, f"{out_dir}/table")
    saved = spark.read.parquet(f"{out_dir}/table")
    write_lines(geo.surge_report_lines(saved), "line", f"{out_dir}/report")
    return saved


def cell_hour_export(spark: SparkSession, lines_path: str, poi_path: str, out_dir: str) -> DataFrame:
    """Drop-offs of every POI cell and hour as report lines, the newest date first: text part
    files in that order in ``report/``, the numbered lines in ``table/``."""
    index = geo.poi_cell_index(read_poi_places(spark, poi_path))
    write_table(geo.cell_hour_dropoffs(_located_trips(spark, lines_path), index), f"{out_dir}/counts")
    write_table(geo.cell_hour_report_lines(spark.read.parquet(f"{out_dir}/counts")), f"{out_dir}/table")
    saved = spark.read.parquet(f"{out_dir}/table")
    write_lines(saved.orderBy("order_no"), "line", f"{out_dir}/report")
    return saved


def vocabulary_probes(spark: SparkSession, corpus_path: str, out_dir: str, k: int = 5000,
                      probes: list[str] | None = None) -> DataFrame:
    """Count words, write the ranked ``k``-word vocabulary to ``vocabulary/`` and return the
    probe words' ranks (-1 outside the vocabulary)."""
    lines = read_corpus_lines(spark, corpus_path)
    vocab = text.vocabulary(text.word_counts(lines), k)
    write_table(vocab, f"{out_dir}/vocabulary")
    saved = spark.read.parquet(f"{out_dir}/vocabulary")
    return text.word_positions(saved, text.probe_frame(spark, probes))


def page_keywords(spark: SparkSession, corpus_path: str, out_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` words that set each page apart from the others, written to ``keywords/``; word
    counts per page go to ``counts/``."""
    write_table(pages.page_word_counts(read_corpus_lines(spark, corpus_path)), f"{out_dir}/counts")
    write_table(pages.page_keywords(spark.read.parquet(f"{out_dir}/counts"), k), f"{out_dir}/keywords")
    return spark.read.parquet(f"{out_dir}/keywords")


def find_related_pages(spark: SparkSession, corpus_path: str, out_dir: str, k: int = 5, n_words: int = 5000) -> DataFrame:
    """For each page the ``k`` others most alike in their use of the ``n_words`` most frequent words, written to
    ``related/``. What the search needs more than once is kept beside it."""
    def saved(rows: DataFrame, name: str) -> DataFrame:
        write_table(rows, f"{out_dir}/{name}")
        return spark.read.parquet(f"{out_dir}/{name}")

    lines = read_corpus_lines(spark, corpus_path)
    counts = saved(pages.page_word_counts(lines), "counts")
    vocab = saved(text.vocabulary(text.word_counts(lines), n_words), "vocabulary")
    words = saved(related_pages.page_words(counts, vocab), "words")
    profiles = saved(related_pages.page_profiles(words), "profiles")
    near = saved(related_pages.matches_in_block(profiles, k, n_words), "near")
    beyond = saved(related_pages.matches_beyond(profiles, near, k, n_words), "beyond")
    return saved(related_pages.related_pages(words, profiles, near.union(beyond), k), "related")


def index_phrases(spark: SparkSession, corpus_path: str, out_dir: str) -> DataFrame:
    """Index the words of all pages with their places in ``index/``, for ``pages.find_phrases``.

    The index is sorted by word, so a search reads only the files with its words; a common word
    has many files."""
    index = pages.page_word_index(read_corpus_lines(spark, corpus_path))
    order = ["word", "text", "pos"]
    write_table(index.repartitionByRange(*order).sortWithinPartitions(*order), f"{out_dir}/index")
    return spark.read.parquet(f"{out_dir}/index")


def add_driver_days(trips: DataFrame, out_dir: str) -> None:
    """Add the daily driver summaries of new trips to ``days/``. Earlier trips are not needed, and trips
    added again change nothing."""
    retention.daily_drivers(trips).write.mode("append").parquet(f"{out_dir}/days")


def driver_retention(spark: SparkSession, out_dir: str) -> DataFrame:
    """Estimated drivers active in both of two weeks, from the summaries in ``days/``."""
    return retention.weekly_retention(spark.read.parquet(f"{out_dir}/days"))


def repair_positions(spark: SparkSession, lines_path: str, out_dir: str) -> DataFrame:
    """Trip positions from raw lines, gaps filled from the same taxi's neighbouring trips, written to
    ``positions/``."""
    trips = trip_lines.parse_null_policy(read_trip_lines(spark, lines_path))
    write_table(positions.repair_positions(trips), f"{out_dir}/positions")
    return spark.read.parquet(f"{out_dir}/positions")


FILE_SCHEMA = ("source_file string, n_lines bigint, n_skipped bigint, n_rejected bigint, n_loaded bigint, "
               "first_pickup timestamp_ntz, last_pickup timestamp_ntz, total_amount decimal(22,2), load string")


def _loaded_files(spark: SparkSession, out_dir: str) -> DataFrame:
    try:
        return spark.read.schema(FILE_SCHEMA).parquet(f"{out_dir}/files")
    except AnalysisException:  # none yet
        return spark.createDataFrame([], FILE_SCHEMA)


def load_trip_files(spark: SparkSession, lines_path: str, out_dir: str) -> DataFrame:
    """Load the files of raw trip lines that are not in ``out_dir`` yet; returns the control totals
    of all files loaded so far.

    Typed trips go to ``trips/``, a folder per load, and then the files' totals to ``files/``. If
    a load stops in between, its trips are never read, and its files are loaded again.
    """
    load = f"load-{uuid.uuid4().hex}"
    done = _loaded_files(spark, out_dir).select("source_file")
    lines = trip_lines.load_lines(read_trip_lines(spark, lines_path).join(done, "source_file", "left_anti"))
    write_table(lines.where("status = 'loaded'").drop("status"), f"{out_dir}/trips/load={load}")
    trip_lines.file_totals(lines).withColumn("load", F.lit(load)).write.mode("append").parquet(f"{out_dir}/files")
    return _loaded_files(spark, out_dir).drop("load")


def read_loaded_trips(spark: SparkSession, out_dir: str) -> DataFrame:
    """The typed trips of all complete loads, each with its ``source_file``."""
    loads = _loaded_files(spark, out_dir).select("load").distinct()
    return spark.read.parquet(f"{out_dir}/trips").join(loads, "load", "left_semi").drop("load")
