"""Quality rules judged per document and per host.

A document fails when it has too few words, too much repeated text, or clearly too many
symbols or repeated lines. Between few and clearly too many, its host decides: the higher
the host's share of suspect documents, the lower the limit. That share is shrunk towards
the share of all hosts with a beta prior fitted to the hosts themselves, so a host with
three documents is not condemned by two of them. A document that breaks no rule is never
dropped because of its neighbours.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.llm.texts import as_bytes
from meterline.operators.joins import with_facts

WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: For each measure, the limits per word for documents of the worst and of spotless hosts.
WORD_LIMITS = {"n_symbols": (0.1, 0.2), "n_dup_lines": (0.03, 0.05)}
#: From this rate on, a host's documents are held to the lower limits.
MAX_HOST_RATE = 0.5

_SYMBOLS = b"#*$%&|<>"
#: ASCII white space and the bytes that continue a UTF-8 character.
_NOT_WORD_STARTS = bytes([0x20, *range(0x09, 0x0E), *range(0x80, 0xC0)])
_MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside windows of ``window`` words that occur twice or more."""
    if len(words) <= window:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    n = len(ids) - window + 1
    keys = np.zeros(n, np.uint64)
    for i in range(window):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + (ids[i:i + n] ^ (keys >> np.uint64(29)))
    order = np.argsort(keys)
    equal = keys[order[1:]] == keys[order[:-1]]
    if not equal.any():
        return 0
    marks = np.zeros(len(ids) + 1, np.int64)
    hit = np.zeros(n, bool)
    hit[order[1:][equal]] = True
    hit[order[:-1][equal]] = True
    starts = np.flatnonzero(hit)
    marks[starts] += 1
    np.subtract.at(marks, starts + window, 1)
    return int((np.cumsum(marks) > 0).sum())


def measure_text(text: bytes) -> tuple[int, int, int, int, int]:
    """The five measures of one text, in the order of ``_MEASURES``."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), len(text.translate(None, _NOT_WORD_STARTS)),
            len(text) - len(text.translate(None, _SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(words))


@F.arrow_udf(T.StructType([T.StructField(m, T.LongType()) for m in _MEASURES]))
def _measures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        flat = itertools.chain.from_iterable(map(measure_text, as_bytes(texts)))
        table = np.fromiter(flat, np.int64, len(_MEASURES) * len(texts)).reshape(-1, len(_MEASURES))
        yield pa.StructArray.from_arrays([pa.array(c) for c in table.T], _MEASURES)


#: Marked so that a filter on the verdict doesn't run it a second time.
_measures = _measures.asNondeterministic()


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the five measures and two verdicts: ``base_failed`` (too few words, or
    too many repeated ones) and ``suspect`` (that, or symbols or repeated lines above the
    lower limits).
    A null text has no words and fails."""
    measured = docs.withColumn("_m", _measures(F.col(text_col)))
    out = measured.withColumns({m: F.col(f"_m.{m}") for m in _MEASURES}).drop("_m")
    base = ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    return out.withColumn("base_failed", base).withColumn("suspect", F.col("base_failed") | _above_limits(F.lit(1.0)))


def _above_limits(strictness: Column) -> Column:
    """Whether symbols or repeated lines exceed their limits: the upper ones at strictness 0,
    the lower ones at 1."""
    over = [F.col(m) > (high - (high - low) * strictness) * F.col("n_words") for m, (low, high) in WORD_LIMITS.items()]
    return over[0] | over[1]


def host_rates(measured: DataFrame, host_col: str) -> DataFrame:
    """One row per host (null is a host): ``n_docs``, ``n_failed`` and ``host_rate``, the
    posterior mean failure rate under a beta prior.

    The prior's mean is the share of failures over all documents. Its strength follows
    from the spread of the hosts' own rates: the less they differ beyond what chance
    explains, the stronger it is.
    """
    hosts = measured.groupBy(F.col(host_col).alias("_host")).agg(
        F.count("*").alias("n_docs"), F.sum(F.col("suspect").cast("long")).alias("n_failed"))
    n, k = F.col("n_docs"), F.col("n_failed")
    sums = hosts.agg(F.sum(n).alias("n"), F.sum(k).alias("k"), F.count("*").alias("h"),
                     F.sum(k * k / n).alias("kk"), F.sum(n * n).cast("double").alias("nn"))
    # Mean squares between and within hosts give rho, the correlation of documents of one host.
    mean = F.col("k") / F.col("n")
    between = F.try_divide(F.col("kk") - F.col("n") * mean * mean, F.col("h") - 1)
    within = F.try_divide(F.col("k") - F.col("kk"), F.col("n") - F.col("h"))
    size = F.try_divide(F.col("n") - F.col("nn") / F.col("n"), F.col("h") - 1)
    rho = F.least(F.greatest(F.try_divide(between - within, between + (size - 1) * within), F.lit(1e-4)), F.lit(0.99))
    prior = sums.select(mean.alias("_mean"), F.coalesce(rho, F.lit(1e-4)).alias("_rho"))
    strength = (1 - F.col("_rho")) / F.col("_rho")
    # The prior is a single row.
    return hosts.join(F.broadcast(prior)).select(
        "_host", "n_docs", "n_failed",
        ((k + strength * F.col("_mean")) / (n + strength)).alias("host_rate"))


def judge(docs: DataFrame, host_col: str = "source", text_col: str = "text",
          max_host_rate: float = MAX_HOST_RATE) -> DataFrame:
    """``docs`` with measures, ``host_rate`` and ``kept``.

    Every input row comes back once, repeated rows included. Columns of ``docs`` named
    like a result column are replaced. The texts are measured twice, once for the hosts'
    rates and once for the documents, which costs less than storing them in between.
    """
    host = F.col(host_col).alias(host_col)
    rates = host_rates(measure(docs.select(host, F.col(text_col).alias("_t")), "_t"), host_col)
    rates = rates.select("_host", "host_rate", F.col("n_docs").alias("_docs"))
    out = measure(docs.drop("host_rate", "kept"), text_col)
    out = with_facts(out, host_col, rates, "_host", count_col="_docs").drop("_docs")
    strictness = F.least(F.coalesce(F.try_divide("host_rate", F.lit(max_host_rate)), F.lit(1.0)), F.lit(1.0))
    rejected = F.col("base_failed") | (F.col("suspect") & _above_limits(strictness))
    return out.withColumn("kept", ~rejected)
