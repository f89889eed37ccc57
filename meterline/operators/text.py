"""Corpus analytics: tokens, word counts, ranked vocabulary, probe ranks and page splitting.

Tokenising is pure column expressions (split, transform, filter on arrays), so lines of
any length are processed whole inside generated code. Word counts combine map-side
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.text import PAGE_MARKER, clean_page, java_trim, word_tokens
from meterline.operators.ranking import top_k

# Probe words whose vocabulary rank the corpus job reports.
DEFAULT_PROBES = ["during", "and", "time", "protein", "car"]


def tokenize_corpus(lines: DataFrame) -> DataFrame:
    """One row per kept token: ``line_id``, 0-based ``pos`` among kept tokens, ``word``."""
    return lines.select("line_id", F.posexplode(word_tokens(F.col("line"))).alias("pos", "word"))


def word_counts(lines: DataFrame) -> DataFrame:
    """Occurrences of each normalised word over all lines."""
    words = lines.select(F.explode(word_tokens(F.col("line"))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def _vocab_order(count_col: str = "n"):
    return [F.desc(count_col), F.asc("word")]


def vocabulary(counts: DataFrame, k: int = 5000) -> DataFrame:
    """The ``k`` most frequent words with their 0-based rank; ties by word."""
    best = top_k(counts, k, _vocab_order(), rank_col="rank")
    return best.select("word", "n", (F.col("rank") - 1).cast("int").alias("position"))


def word_positions(vocab: DataFrame, probes: DataFrame) -> DataFrame:
    """Vocabulary rank of each ``probe`` (case-insensitive), -1 when outside the vocabulary.

    The vocabulary holds at most k rows, so broadcasting it is bounded by k.
    """
    ranks = F.broadcast(vocab.select("word", "position"))
    joined = probes.join(ranks, F.upper(probes["probe"]) == ranks["word"], "left")
    return joined.select("probe", F.coalesce(F.col("position"), F.lit(-1)).cast("int")
                         .alias("position"))


def probe_frame(spark: SparkSession, probes: list[str] | None = None) -> DataFrame:
    """A one-column ``probe`` table of query words."""
    words = probes if probes is not None else DEFAULT_PROBES
    return spark.createDataFrame([(w,) for w in words], "probe string")


def corpus_pages(lines: DataFrame, marker: str = PAGE_MARKER) -> DataFrame:
    """Every cleaned page text: lines split at ``marker``, non-alphanumerics blanked.

    ``piece_no`` is the 0-based index of the piece in its line, counting dropped pieces.
    """
    pieces = F.split(java_trim(F.col("line")), _literal_regex(marker))
    exploded = lines.select("line_id", F.posexplode(pieces).alias("piece_no", "piece"))
    cleaned = exploded.select("line_id", F.col("piece_no").cast("int").alias("piece_no"),
                              clean_page(F.col("piece")).alias("page"))
    return cleaned.filter(F.length("page") > 0)


def split_pages(lines: DataFrame, limit: int = 10, marker: str = PAGE_MARKER) -> DataFrame:
    """The first ``limit`` cleaned pages in file order (by ``line_id``, then piece)."""
    pages = corpus_pages(lines, marker)
    first = top_k(pages, limit, [F.asc("line_id"), F.asc("piece_no")], rank_col="order_no")
    return first.select(F.col("order_no").cast("int"), "line_id", "piece_no", "page")


def _literal_regex(text: str) -> str:
    return "\\Q" + text + "\\E"


# ---------------------------------------------------------------------------------------
# Approximate vocabulary with a bounded shuffle.
# ---------------------------------------------------------------------------------------

def approx_vocabulary(lines: DataFrame, k: int = 5000, capacity: int | None = None,
                      candidates: int | None = None) -> DataFrame:
    """Estimated top-``k`` words for corpora whose distinct words are too many to shuffle.

    Pass 1 sketches the most frequent words, tracking at most ``capacity`` at a time, so
    each task sends a bounded summary however large the vocabulary. Pass 2 counts the
    best ``candidates`` of them exactly, so ``n_est`` never exceeds the true count. A word
    is missed only if the sketch's error kept it from the candidates, of which there are
    well over ``k``.
    """
    capacity = min(capacity or 20 * k, 1_000_000)
    candidates = min(candidates or 2 * k, capacity)
    words = lines.select(F.explode(word_tokens(F.col("line"))).alias("word"))
    sketch = words.agg(F.call_function("approx_top_k", "word", F.lit(candidates), F.lit(capacity)).alias("top"))
    chosen = sketch.select(F.explode("top.item").alias("word"))
    exact = words.join(F.broadcast(chosen), "word", "left_semi")
    counted = exact.groupBy("word").agg(F.count(F.lit(1)).alias("n_est"))
    best = top_k(counted, k, _vocab_order("n_est"), rank_col="rank")
    return best.select("word", "n_est", (F.col("rank") - 1).cast("int").alias("position"))

