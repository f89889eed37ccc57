"""Post feed and follower-reach queries over ``post_feed`` and ``relay_lines``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators import posts, reach
from meterline.session import new_run_dir
from meterline.sources.tables import read_post_feed, read_relay_lines, table_path

# The slide boundary at which the single-boundary leaderboard queries are published.
PUBLISHED_AT = dt.datetime(2019, 10, 7, 12, 0, 0)


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_post_feed(spark, table_path(data_dir, "post_feed"))


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts.parse_post_lines(read_relay_lines(spark, table_path(data_dir, "relay_lines")))


def extract_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed post deliveries, flattened."""
    return posts.extract_posts(_feed(spark, data_dir))


def malformed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skipped deliveries with the reason, written to a quarantine table and read from it."""
    path = new_run_dir(spark, "malformed-posts")
    found = posts.malformed_posts(_feed(spark, data_dir))
    found.write.parquet(path)
    return spark.read.schema(found.schema).parquet(path)


def track_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts mentioning ``data`` as a whole word."""
    return posts.track_keywords(posts.extract_posts(_feed(spark, data_dir)), ["data"])


def parse_post_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Author and follower records from relay lines."""
    return _records(spark, data_dir)


def windowed_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reach per author and 300 s window sliding by 20 s."""
    return reach.windowed_reach(_records(spark, data_dir))


def running_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of window reaches per author."""
    return reach.running_reach(_records(spark, data_dir))


def author_reach_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain follower sum per author."""
    return reach.author_reach_once(_records(spark, data_dir))


def running_reach_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running reach as published at the fixed slide boundary."""
    return reach.running_reach_as_of(_records(spark, data_dir), PUBLISHED_AT)


def reach_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 authors by running reach."""
    return reach.reach_leaderboard(reach.running_reach(_records(spark, data_dir)), 20)


def leaderboard_at_slide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 as published at the fixed slide boundary."""
    totals = reach.running_reach_as_of(_records(spark, data_dir), PUBLISHED_AT)
    return reach.reach_leaderboard(totals, 20)


def leaderboard_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every published top 20, one per slide."""
    return reach.leaderboard_history(_records(spark, data_dir), 20)


def _keyword_records(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = posts.track_keywords(posts.extract_posts(_feed(spark, data_dir)), ["data"])
    return kept.select("screen_name", "followers", F.col("received_at"))


def keyword_reach_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 authors by running reach of keyword posts from raw post JSON."""
    return reach.reach_leaderboard(reach.running_reach(_keyword_records(spark, data_dir)), 20)


def keyword_leaderboard_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every top 20 of keyword-post reach, one per 20-second slide, from raw post JSON."""
    return reach.leaderboard_history(_keyword_records(spark, data_dir), 20)


def author_follower_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread and drift of each author's reported follower count across their posts."""
    return posts.follower_drift(posts.extract_posts(_feed(spark, data_dir)))


def reach_leaderboard_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors entering and leaving the top 20 at every published slide."""
    return reach.leaderboard_churn(reach.leaderboard_history(_records(spark, data_dir), 20))

