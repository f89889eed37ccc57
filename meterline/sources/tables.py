"""Declared schemas and readers for the six input tables.

Every reader passes an explicit schema, so no inference job runs and Parquet scans
prune to the columns a query uses. Paths may be a Parquet file or folder; the raw
readers also accept plain text (one record per line) for the original file formats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)

# Trip records after a typed ingest: the 17 positional fields of the raw trip feed.
TAXI_TRIPS_SCHEMA = T.StructType([
    T.StructField("medallion", T.StringType()),
    T.StructField("hack_license", T.StringType()),
    T.StructField("pickup_datetime", T.TimestampNTZType()),
    T.StructField("dropoff_datetime", T.TimestampNTZType()),
    T.StructField("trip_time_in_secs", T.DoubleType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("pickup_longitude", T.DoubleType()),
    T.StructField("pickup_latitude", T.DoubleType()),
    T.StructField("dropoff_longitude", T.DoubleType()),
    T.StructField("dropoff_latitude", T.DoubleType()),
    T.StructField("payment_type", T.StringType()),
    T.StructField("fare_amount", MONEY),
    T.StructField("surcharge", MONEY),
    T.StructField("mta_tax", MONEY),
    T.StructField("tip_amount", MONEY),
    T.StructField("tolls_amount", MONEY),
    T.StructField("total_amount", MONEY),
])

TRIP_FIELD_NAMES = [f.name for f in TAXI_TRIPS_SCHEMA.fields]

# Raw comma-separated trip text, one line per row, with its position in the source files.
TRIP_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# Points of interest; latitude comes first, unlike in trips.
POI_SCHEMA = T.StructType([
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("poi", T.StringType()),
    T.StructField("category", T.StringType()),
])

# Post JSON deliveries as they arrive from the feed.
POST_FEED_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("payload", T.StringType()),
])

# Tagged relay lines `user_name_fc:NAME<===>FOLLOWERS||TEXT||`.
RELAY_LINES_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("line", T.StringType()),
])

# Wiki-dump text lines.
CORPUS_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line", T.StringType()),
])


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _is_text(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder holds plain text: it has files, and none of them is Parquet."""
    if path.rstrip("/").endswith(".parquet"):
        return False
    files = spark.read.text(path).inputFiles()  # lists the files without reading them
    return bool(files) and not any(f.endswith(".parquet") for f in files)


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_taxi_trips(spark: SparkSession, path: str) -> DataFrame:
    """Typed trip records."""
    return _read(spark, path, TAXI_TRIPS_SCHEMA)


def read_trip_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw trip lines as ``line_id, source_file, line_no, line``.

    A Parquet table is read with its declared schema. Plain text (optionally bzip2 or
    gzip compressed, codec chosen by extension) gets ``source_file`` from the file name
    and a ``line_id`` that increases in file order.
    """
    if not _is_text(spark, path):
        return _read(spark, path, TRIP_LINES_SCHEMA)
    return _number_text_lines(spark, path)


#: Bits of a line id for its place within the file, which allows files of 256 GB.
_PLACE_BITS = 44
#: Most lines per byte of a compressed file.
_LINES_PER_BYTE = 64


def _number_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files with a ``line_id`` that increases by file name, then by line.

    Spark reads a file in blocks. A line's place is the start of its block plus its number
    within the task that reads it, which needs no shuffle and no second pass. A line number
    without gaps would need one, so ``line_no`` is null.
    """
    raw = spark.read.text(path)
    files = [(name, i << _PLACE_BITS) for i, name in enumerate(sorted(raw.inputFiles()))]
    number = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    lines = raw.select(F.input_file_name().alias("_file"), F.col("value").alias("line"),
                       (F.col("_metadata.file_block_start") * _LINES_PER_BYTE + number).alias("_place"))
    return lines.join(spark.createDataFrame(files, "_file string, _base long"), "_file").select(
        (F.col("_base") + F.col("_place")).alias("line_id"),
        F.element_at(F.split("_file", "/"), -1).alias("source_file"),
        F.lit(None).cast("long").alias("line_no"), "line")


def read_poi_places(spark: SparkSession, path: str) -> DataFrame:
    """Points of interest; text input uses the double-pipe separator ``lat||lon||poi||category``."""
    if not _is_text(spark, path):
        return _read(spark, path, POI_SCHEMA)
    return (spark.read.option("sep", "||").option("quote", "").option("escape", "")
            .option("mode", "PERMISSIVE").schema(POI_SCHEMA).csv(path))


def read_post_feed(spark: SparkSession, path: str) -> DataFrame:
    """Post JSON deliveries."""
    return _read(spark, path, POST_FEED_SCHEMA)


def read_relay_lines(spark: SparkSession, path: str) -> DataFrame:
    """Tagged relay lines."""
    return _read(spark, path, RELAY_LINES_SCHEMA)


def read_corpus_lines(spark: SparkSession, path: str) -> DataFrame:
    """Corpus lines; plain UTF-8 text input is numbered in file order."""
    if not _is_text(spark, path):
        return _read(spark, path, CORPUS_LINES_SCHEMA)
    numbered = _number_text_lines(spark, path)
    return numbered.select("line_id", F.col("source_file").alias("file_name"), "line")


def stream_source_path(path: str) -> str:
    """Path for a file stream source that may name a single file or a folder.

    The file source only accepts a single file when the path is a glob, so the last
    path element is wrapped in a one-alternative ``{...}`` pattern, which matches
    exactly the same file or folder. Paths that already hold glob characters pass as given.
    """
    if any(ch in path for ch in "{}[]*?"):
        return path
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/{{{name}}}" if parent else f"{{{name}}}"


# Table name -> reader, for folders holding the six tables as ``<name>.parquet``.
READERS = {
    "taxi_trips": read_taxi_trips,
    "trip_lines": read_trip_lines,
    "poi_places": read_poi_places,
    "post_feed": read_post_feed,
    "relay_lines": read_relay_lines,
    "corpus_lines": read_corpus_lines,
}


def register_views(spark: SparkSession, data_dir: str, names: list[str] | None = None,
                   **frames: DataFrame) -> list[str]:
    """Register tables as temporary views so they can be queried with ``spark.sql``.

    Each named table of ``data_dir`` (all six by default) becomes a view under its name,
    read with its declared schema; ``frames`` adds views of any other DataFrames (for
    example an operator's result) under the given names. SQL over the views goes through
    the same optimizer as the DataFrame queries. Returns the registered names.
    """
    registered = []
    for name in names if names is not None else list(READERS):
        READERS[name](spark, table_path(data_dir, name)).createOrReplaceTempView(name)
        registered.append(name)
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
        registered.append(name)
    return registered

