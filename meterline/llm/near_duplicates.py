"""Near-duplicate documents by min-max hashing, confirmed on full shingle sets.

A document is the set of its five-word shingles. Of each permutation of all shingles both
the smallest and the largest of the set are kept, so half as many permutations fill a
signature. Documents that agree on a band of it may have a partner. Among those, and only
those, links are found exactly:

* Shingles are ordered by how many documents have them, the rarest first. Two sets that
  are alike enough share one of their first few, so documents meet only at those.
* Documents that meet are first compared with the smallest id at the meeting point. That
  connects large groups of copies with one comparison per document instead of one per pair.
* Only documents still in different components are then compared with each other, and only
  those whose set sizes and meeting places allow a link. Pages made from one template, which
  share much but not enough, are told apart by these few numbers without being paired.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.llm.texts import as_bytes, mix_bits, word_runs
from meterline.operators.components import connected_components
from meterline.operators.joins import with_facts
from meterline.sources.sinks import stored

SHINGLE_WORDS = 5
#: At a similarity of 0.8 a pair misses all bands with a chance of 1 in 14,000, at 0.85 of 1 in 1.3 million.
BANDS, ROWS = 24, 5
PERMUTATIONS = BANDS * ROWS // 2
_SLICE_ROWS = 1024


def shingles(texts: list[bytes], size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, and the text each belongs to, in that order. A
    text with fewer words is one shingle; one without words has none."""
    runs = word_runs(texts)
    n = len(runs.hashes)
    if not n:
        return runs.hashes, runs.doc
    keys = np.zeros(n, np.uint64)
    for step in range(size):
        same = runs.doc[step:] == runs.doc[:n - step]
        keys[:n - step] = np.where(same, mix_bits(keys[:n - step] + runs.hashes[step:]), keys[:n - step])
    first = np.diff(runs.doc, prepend=-1) != 0
    whole = np.zeros(n, bool)
    whole[:max(n - size + 1, 0)] = runs.doc[size - 1:] == runs.doc[:n - size + 1]
    keep = whole | first
    keys, doc = keys[keep], runs.doc[keep]
    order = np.lexsort((keys, doc))
    keys, doc = keys[order], doc[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (doc[1:] != doc[:-1])
    return keys[new], doc[new]


def signatures(keys: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A row of ``2 * PERMUTATIONS`` values per set: all minima, then all maxima."""
    factors = mix_bits(np.arange(1, PERMUTATIONS + 1, dtype=np.uint64)) | np.uint64(1)
    out = np.empty((len(first), 2 * PERMUTATIONS), np.uint64)
    for i, factor in enumerate(factors):
        permuted = keys * factor
        permuted ^= permuted >> np.uint64(31)
        out[:, i] = np.minimum.reduceat(permuted, first)
        out[:, PERMUTATIONS + i] = np.maximum.reduceat(permuted, first)
    return out


_SUMMARY = T.StructType([T.StructField("n_shingles", T.LongType()), T.StructField("set_key", T.BinaryType()),
                         T.StructField("bands", T.ArrayType(T.LongType()))])


@F.arrow_udf(_SUMMARY)
def _summaries(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Size, identity and band keys of each text's shingle set."""
    for column in batches:
        texts = as_bytes(column)
        counts, names, bands = [], [], []
        for at in range(0, len(texts), _SLICE_ROWS):
            part = texts[at:at + _SLICE_ROWS]
            keys, doc = shingles(part)
            n = np.bincount(doc, minlength=len(part))
            filled = np.flatnonzero(n)
            identity, banded = np.zeros((len(part), 2), np.uint64), np.zeros((len(part), BANDS), np.uint64)
            if len(filled):
                first = np.searchsorted(doc, filled)
                identity[filled] = np.stack([np.add.reduceat(keys, first), np.add.reduceat(mix_bits(keys), first)], 1)
                rows = signatures(keys, first).reshape(len(filled), BANDS, ROWS)
                key = np.tile(np.arange(BANDS, dtype=np.uint64), (len(filled), 1))
                for row in range(ROWS):
                    key = mix_bits(key + rows[:, :, row])
                banded[filled] = key
            counts.append(n)
            names += [row.tobytes() for row in identity]
            bands.append(banded.view(np.int64))
        table = np.concatenate([np.zeros((0, BANDS), np.int64), *bands])
        lists = pa.FixedSizeListArray.from_arrays(pa.array(table.ravel()), BANDS).cast(pa.list_(pa.int64()))
        sizes = np.concatenate([np.zeros(0, np.int64), *counts]).astype(np.int64)
        yield pa.StructArray.from_arrays([pa.array(sizes), pa.array(names, pa.binary()), lists], _SUMMARY.names)


@F.arrow_udf(T.ArrayType(T.LongType()))
def _shingle_sets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for column in batches:
        texts = as_bytes(column)
        lists = []
        for at in range(0, len(texts), _SLICE_ROWS):
            keys, doc = shingles(part := texts[at:at + _SLICE_ROWS])
            starts = np.searchsorted(doc, np.arange(len(part) + 1))
            lists.append(pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(keys.view(np.int64))))
        yield pa.concat_arrays(lists) if lists else pa.array([], pa.list_(pa.int64()))


def _first_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """The shingles at which a document may meet a partner: ``shingle``, ``id``, ``n`` and
    ``place`` (how many of its shingles come before).

    With a set of n, at least ``percent`` of it must be shared, so one of the first
    n - ceil(n * percent / 100) + 1 is. Shingles of a single document come first of all;
    they only use up places."""
    each = sets.select("id", "n", F.explode("shingles").alias("shingle"))
    shared = each.groupBy("shingle").agg(F.count("*").alias("df")).where("df > 1")
    facts = shared.withColumnRenamed("shingle", "_shingle")
    common = with_facts(each, "shingle", facts, "_shingle", count_col="df").where("df is not null")
    own = Window.partitionBy("id")
    ranked = common.withColumn("place", F.col("n") - F.count("*").over(own) - 1
                               + F.row_number().over(own.orderBy("df", "shingle")))
    return ranked.where(F.col("place") <= F.col("n") - F.ceil(F.col("n") * percent / 100)).drop("df")


def _can_link(n: tuple[Column, Column], place: tuple[Column, Column], percent: int) -> Column:
    """Whether two sets that first meet at these places can still share enough."""
    needed = percent * (n[0] + n[1]) / (100 + percent)
    return F.least(n[0] - place[0], n[1] - place[1]) >= needed - 1e-6


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets are alike enough. One ``a`` may be in most pairs."""
    pairs = stored(pairs.distinct(), "candidate-pairs")
    often = pairs.groupBy(F.col("a").alias("id")).agg(F.count("*").alias("_pairs"))
    firsts = sets.join(often, "id").select(F.col("id").alias("_id"), F.col("shingles").alias("_a"), "_pairs")
    seconds = sets.select(F.col("id").alias("b"), F.col("shingles").alias("_b"))
    both = F.size(F.array_intersect("_a", "_b"))
    either = F.size("_a") + F.size("_b") - both
    full = with_facts(pairs.join(seconds, "b"), "a", firsts, "_id", count_col="_pairs")
    return full.where(100 * both >= percent * either).select("a", "b")


def _apart(grouped: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` of documents that meet at a shingle, are in different components and can link.

    Sizes and places are paired first, and documents only for those that fit."""
    kinds = grouped.select("shingle", "n", "place").distinct()
    others = kinds.select("shingle", F.col("n").alias("o_n"), F.col("place").alias("o_place"))
    fitting = kinds.join(others, "shingle").where(_can_link((F.col("n"), F.col("o_n")), (F.col("place"), F.col("o_place")), percent))
    other = grouped.select("shingle", *[F.col(c).alias(f"o_{c}") for c in ("id", "n", "place", "component")])
    pairs = grouped.join(fitting, ["shingle", "n", "place"]).join(other, ["shingle", "o_n", "o_place"])
    return pairs.where((F.col("id") < F.col("o_id")) & (F.col("component") != F.col("o_component"))).select(
        F.col("id").alias("a"), F.col("o_id").alias("b"))


def link_components(sets: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``component`` of all linked sets. ``sets`` has ``id``, ``n`` and
    ``shingles``."""
    meets = stored(_first_shingles(sets, percent), "first-shingles")
    hubs = meets.groupBy("shingle").agg(F.min(F.struct("id", "n", "place")).alias("hub"))
    to_hub = meets.join(hubs, "shingle").where(F.col("id") != F.col("hub.id")).where(
        _can_link((F.col("n"), F.col("hub.n")), (F.col("place"), F.col("hub.place")), percent))
    links = stored(_confirmed(to_hub.select(F.col("hub.id").alias("a"), F.col("id").alias("b")), sets, percent), "hub-links")
    known = connected_components(links)
    grouped = meets.join(known, F.col("id") == F.col("node"), "left").withColumn(
        "component", F.coalesce("component", "id")).drop("node")
    open_groups = grouped.groupBy("shingle").agg(F.min("component").alias("_l"), F.max("component").alias("_h"))
    grouped = stored(grouped.join(open_groups.where("_l < _h").select("shingle"), "shingle"), "open-groups")
    more = _confirmed(_apart(grouped, percent), sets, percent)
    return connected_components(links.unionByName(more))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every row of ``docs``.

    Documents are linked when their shingle sets share at least ``percent`` hundredths of
    their union. The component is the smallest id reachable; ``kept`` marks that document.
    A text without words is linked with nothing. Equal sets count as one until the end, so
    exact copies cost nothing more. Rows that repeat an id with the same text are kept or
    dropped together; one id with different texts joins their components. A null id takes
    part only as a copy: its component is that of an equal text with an id, else null.
    """
    summed = docs.select(F.col(id_col).alias("doc_id"), _summaries(F.col(text_col)).alias("_s"))
    all_rows = stored(summed.select("doc_id", "_s.*"), "shingle-summaries")
    named = all_rows.where("n_shingles > 0 and doc_id is not null")
    classes = stored(named.groupBy("set_key", "n_shingles").agg(F.min(F.struct("doc_id", "bands")).alias("_f")).select(
        F.col("set_key").alias("_key"), F.col("_f.doc_id").alias("id"), "_f.bands"), "shingle-classes")
    banded = classes.select("id", F.explode("bands").alias("band"))
    full = banded.groupBy("band").agg(F.min("id").alias("_l"), F.max("id").alias("_h")).where("_l < _h").select("band")
    partnered = banded.join(full, "band", "left_semi").select("id").distinct()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("_text")).join(partnered, "id").dropDuplicates(["id"])
    sets = texts.select("id", _shingle_sets(F.col("_text")).alias("shingles"))
    sets = stored(sets.select("id", F.size("shingles").cast("long").alias("n"), "shingles"), "shingle-sets")
    found = link_components(sets, percent)
    ends = classes.select("_key", "id").join(found, F.col("id") == F.col("node"), "left").select(
        "_key", F.coalesce("component", "id").alias("_component"))
    out = all_rows.join(ends, F.when(F.col("n_shingles") > 0, F.col("set_key")) == F.col("_key"), "left")
    component = F.coalesce("_component", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near copies: that with the smallest id.

    Rows that share an id are one document. A row without an id goes by its text."""
    by_text = -1 - F.shiftrightunsigned(F.xxhash64(F.coalesce(text_col, F.lit(""))), 1)
    keyed = docs.withColumn("_key", F.coalesce(F.col(id_col).cast("long"), by_text))
    found = near_duplicates(keyed.select("_key", F.col(text_col).alias("_text")), "_key", "_text", percent)
    kept = found.where("kept").select(F.col("doc_id").alias("_key"))
    return keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).drop("_key")
