"""Post feed operators: JSON extraction with quarantine, keyword tracking, relay-line parsing.

JSON is parsed once per delivery into Spark's VARIANT type, which keeps the JSON type
of every value. That lets extraction demand a real JSON string for ``text`` and a real
64-bit JSON integer for the follower count (a quoted or comma-formatted count, a
fraction or a null is a missing field), with no Python on the executors. The same
functions serve batch tables and streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.functions.text import hashtags, mentions_keyword
from meterline.functions.times import parse_timestamp
from meterline.operators.ranking import top_k_per_group
from meterline.operators.reach import windowed_reach

POST_COLUMNS = ["msg_id", "received_at", "post_id", "created_at", "screen_name", "followers",
                "text"]

# Relay line format: user_name_fc:NAME<===>FOLLOWERS||TEXT||
RECORD_SEP = "||"
AUTHOR_TAG = "user_name_fc:"
COUNT_SEP = "<===>"

# Optional sign and ASCII digits, white space around allowed.
_INTEGER_PATTERN = r"^\s*[+-]?\d+\s*$"

DEFAULT_KEYWORDS = ["data"]


def _field(doc: Column, path: str) -> Column:
    return F.variant_get(doc, path, "variant")


def _json_type(doc: Column, path: str) -> Column:
    return F.schema_of_variant(_field(doc, path))


def classify_posts(feed: DataFrame) -> DataFrame:
    """Every delivery with its extracted fields and a ``reason`` (null when it is kept).

    ``reason`` is ``bad_json`` when the payload is not one complete JSON object and
    ``missing_field`` when a required field is absent, null or of the wrong type.
    """
    # The parser ignores what follows a value, so the payload goes into a list with its own hash
    # after it. Only if the payload is one complete value can the hash be the second element.
    mark = F.xxhash64("payload")
    listed = F.try_parse_json(F.concat(F.lit("["), F.col("payload"), F.lit(","), mark.cast("string"), F.lit("]")))
    # A generator, because filters on several fields would otherwise parse once for each.
    once = feed.select("msg_id", "received_at", F.inline(F.array(F.struct(listed.alias("listed"), mark.alias("mark")))))
    closed = F.try_variant_get(F.col("listed"), "$[1]", "bigint") == F.col("mark")
    parsed = once.select("msg_id", "received_at", F.when(closed, _field(F.col("listed"), "$[0]")).alias("doc"))
    d = F.col("doc")
    is_object = F.coalesce(F.schema_of_variant(d).startswith("OBJECT"), F.lit(False))
    complete = (
        (_json_type(d, "$.text") == "STRING")
        & F.coalesce(_json_type(d, "$.user").startswith("OBJECT"), F.lit(False))
        & (_json_type(d, "$.user.screen_name") == "STRING")
        & (_json_type(d, "$.user.followers_count") == "BIGINT")
    )
    reason = (F.when(~is_object, F.lit("bad_json"))
              .when(~F.coalesce(complete, F.lit(False)), F.lit("missing_field")))
    return parsed.select(
        "msg_id", "received_at",
        F.when(_json_type(d, "$.id") == "BIGINT", F.variant_get(d, "$.id", "bigint"))
        .alias("post_id"),
        parse_timestamp(F.try_variant_get(d, "$.created_at", "string")).alias("created_at"),
        F.try_variant_get(d, "$.user.screen_name", "string").alias("screen_name"),
        F.try_variant_get(d, "$.user.followers_count", "bigint").alias("followers"),
        F.try_variant_get(d, "$.text", "string").alias("text"),
        reason.alias("reason"),
    )


def extract_posts(feed: DataFrame) -> DataFrame:
    """Flatten well-formed deliveries into post rows; redeliveries stay separate rows."""
    return classify_posts(feed).filter(F.col("reason").isNull()).select(*POST_COLUMNS)


def malformed_posts(feed: DataFrame) -> DataFrame:
    """Deliveries that :func:`extract_posts` skips, with the reason."""
    classified = classify_posts(feed).filter(F.col("reason").isNotNull())
    return classified.select("msg_id", "received_at", "reason")


def track_keywords(posts: DataFrame, keywords: list[str] | None = None) -> DataFrame:
    """Posts whose text mentions a keyword as a whole word, ignoring case."""
    return posts.filter(mentions_keyword(F.col("text"), keywords or DEFAULT_KEYWORDS))


def parse_post_lines(lines: DataFrame) -> DataFrame:
    """Author and follower-count records from tagged relay lines.

    Lines split at every ``||``; segments holding the author tag split again at every tag,
    so a tag forged inside post text yields its own record. A piece needs ``<===>`` and an
    integer count fitting 64 bits; others (continuation lines, empty or comma-formatted
    counts) are dropped.
    """
    segments = F.split(F.col("line"), "\\Q" + RECORD_SEP + "\\E")
    tagged = F.filter(segments, lambda s: s.contains(AUTHOR_TAG))
    pieces = F.flatten(F.transform(tagged, lambda s: F.split(s, "\\Q" + AUTHOR_TAG + "\\E")))
    records = F.filter(pieces, lambda p: p.contains(COUNT_SEP))
    exploded = lines.select("seq", "received_at", F.explode(records).alias("piece"))
    halves = F.split(F.col("piece"), "\\Q" + COUNT_SEP + "\\E")
    count_text = F.get(halves, 1)
    count = F.when(count_text.rlike(_INTEGER_PATTERN),
                   F.regexp_replace(count_text, r"^\s+|\s+$", "").try_cast("bigint"))
    parsed = exploded.select("seq", "received_at", F.get(halves, 0).alias("screen_name"),
                             count.alias("followers"))
    return parsed.filter(F.col("followers").isNotNull())


def distinct_posts(posts: DataFrame) -> DataFrame:
    """``received_at, text`` of each post once: of rows that share a ``post_id`` the first to
    arrive counts. Rows without one are posts of their own."""
    first = posts.where(F.col("post_id").isNotNull()).groupBy("post_id").agg(
        F.min(F.struct("received_at", "msg_id", "text")).alias("first"))
    return first.select("first.received_at", "first.text").unionByName(
        posts.where(F.col("post_id").isNull()).select("received_at", "text"))


def trending_hashtags(posts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` hashtags used by most posts in each sliding window, ties by hashtag.

    Posts are counted per hashtag and slide first; only those counts go to the windows."""
    tags = F.array_distinct(hashtags(F.col("text")))
    used = distinct_posts(posts).select("received_at", F.explode(tags).alias("screen_name"), F.lit(1).alias("followers"))
    windows = windowed_reach(used).select("window_start", "window_end", F.col("screen_name").alias("hashtag"),
                                          F.col("reach").alias("n_posts"))
    best = top_k_per_group(windows, k, ["window_start"], [F.desc("n_posts"), F.asc("hashtag")])
    return best.select("window_start", "window_end", "rank", "hashtag", "n_posts")


def follower_drift(posts: DataFrame) -> DataFrame:
    """Per author, how the follower count reported with their posts moves.

    Returns ``screen_name, n_posts, min_followers, max_followers, spread`` (max - min),
    the counts of the first and last post by arrival (``received_at``, then ``msg_id``)
    and ``drift`` (last - first). Every aggregate combines map-side, so a prolific
    author costs one partial row per task.
    """
    order = F.struct("received_at", "msg_id")
    per_author = posts.groupBy("screen_name").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.min("followers").alias("min_followers"),
        F.max("followers").alias("max_followers"),
        F.min_by("followers", order).alias("first_followers"),
        F.max_by("followers", order).alias("last_followers"),
    )
    return per_author.select(
        "screen_name", "n_posts", "min_followers", "max_followers",
        (F.col("max_followers") - F.col("min_followers")).alias("spread"),
        "first_followers", "last_followers",
        (F.col("last_followers") - F.col("first_followers")).alias("drift"),
    )

