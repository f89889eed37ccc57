"""Alignment of two tokenizers: which tokens of one cover which tokens of the other.

Both tokenizers see the same bytes: a space and the text. Byte offsets at which a token of
each ends cut the text into groups, the smallest stretches that both spell with whole
tokens. Texts are aligned a slice of a batch at a time: the token lists of all its texts
are flattened, running byte sums within each text give the ends of tokens, and a hash join
on (text, end) finds the ends that both tokenizers share.

Counts of token pairs are grouped within each batch first and added up by Spark. To look
them up again, the most frequent pairs go to every task, in a table of fixed size; only the
links of rarer pairs, none of which can have a large share of all, are shuffled.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.llm.byte_level import load_byte_level
from meterline.llm.texts import array_slices
from meterline.sources.sinks import stored

#: Pairs whose counts go to every task.
HOT_PAIRS = 1 << 16
_SLICE_BYTES = 1 << 20

_ALIGNED = T.StructType([
    *[T.StructField(name, T.LongType()) for name in ("n_a", "n_b", "n_groups", "n_links")],
    T.StructField("alignment", T.StringType()),
    T.StructField("pairs", T.ArrayType(T.LongType())), T.StructField("times", T.ArrayType(T.IntegerType()))])


class Aligner:
    """The two tokenizers with the bytes of each of their tokens."""

    def __init__(self, byte_level_path: str, piece_path: str):
        import sentencepiece
        self.a, names = load_byte_level(byte_level_path)
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        self.a_bytes = pa.array(names, pa.binary())
        pieces = [(i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.b_bytes = pa.array([bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                                 for i, p in pieces], pa.binary())
        sides = (("", ";", ","), len(self.a_bytes)), (("|", ","), len(self.b_bytes))
        self.written = pa.array([f"{mark}{i}" for marks, n in sides for mark in marks for i in range(n)], pa.binary())

    def encode(self, texts: list[str]) -> tuple[pa.ListArray, pa.ListArray]:
        """Token ids of each text; none if it is empty or a tokenizer doesn't spell it exactly."""
        spaced = [" " + t for t in texts]
        both = [[self.a.encode_ordinary(t) for t in spaced], self.b.encode(texts, num_threads=1)]
        lists = [pa.array(ids, pa.list_(pa.int32())) for ids in both]
        exact = np.array([t != "" for t in texts], bool)
        for ids, names in zip(lists, (self.a_bytes, self.b_bytes), strict=True):
            ends = np.append(0, np.cumsum(_lengths(names)[ids.flatten().to_numpy()]))[ids.offsets.to_numpy()]
            spelled = _data(names.take(ids.flatten()))
            exact &= np.array([spelled[s:e] == t.encode() for s, e, t in zip(ends, ends[1:], spaced, strict=False)], bool)
        return tuple(lists) if exact.all() else tuple(
            pa.array([x if ok else [] for x, ok in zip(ids, exact, strict=True)], pa.list_(pa.int32())) for ids in both)

    def align(self, texts: list[str]) -> pa.StructArray:
        """A row of ``_ALIGNED`` for each text."""
        a_lists, b_lists = self.encode(texts)
        a, b = _ends(a_lists, self.a_bytes), _ends(b_lists, self.b_bytes)
        shared = a.join(b, ["text", "end"], join_type="inner", left_suffix="_a", right_suffix="_b", use_threads=False)
        # A group ends with these tokens; both columns ascend together.
        last_a, last_b = np.sort(shared["place_a"].to_numpy()), np.sort(shared["place_b"].to_numpy())
        (text_a, end_a, id_a), (text_b, end_b, id_b) = ([t[c].to_numpy() for c in ("text", "total", "id")] for t in (a, b))
        # Between neighbouring ends of either kind lies the overlap of one token of each.
        ends = np.union1d(end_a, end_b)
        left, right = np.searchsorted(end_a, ends), np.searchsorted(end_b, ends)
        links = pa.table({"text": text_a[left], "pair": id_a[left].astype(np.int64) << 32 | id_b[right]})
        pairs = links.group_by(["text", "pair"], use_threads=False).aggregate([("pair", "count")]).sort_by("text")
        count = lambda of: np.bincount(of, minlength=len(texts)).astype(np.int64)
        bounds = pa.array(np.append(0, np.cumsum(count(pairs["text"].to_numpy()))), pa.int32())
        flat = lambda name, kind: pairs[name].combine_chunks().cast(kind)
        return pa.StructArray.from_arrays(
            [*map(pa.array, (count(text_a), count(text_b), count(text_a[last_a]), count(links["text"].to_numpy()))),
             self._write(text_a, id_a, last_a, id_b, last_b, len(texts)),
             pa.ListArray.from_arrays(bounds, flat("pair", pa.int64())),
             pa.ListArray.from_arrays(bounds, flat("pair_count", pa.int32()))], _ALIGNED.names)

    def _write(self, text_a, id_a, last_a, id_b, last_b, n: int) -> pa.Array:
        """The groups of each text as ``a1,a2|b1;a3|b2,b3``."""
        place_a, place_b = np.arange(len(id_a)), np.arange(len(id_b))
        group_a, group_b = np.searchsorted(last_a, place_a), np.searchsorted(last_b, place_b)
        first_a, first_b = np.diff(group_a, prepend=-1) > 0, np.diff(group_b, prepend=-1) > 0
        mark_a = np.where(np.diff(text_a, prepend=-1) > 0, 0, np.where(first_a, 1, 2))
        size_a, size_b = len(self.a_bytes), len(self.b_bytes)
        codes = np.empty(len(id_a) + len(id_b), np.int64)
        at_a = place_a + np.append(0, last_b + 1)[group_a]
        codes[at_a] = id_a + mark_a * size_a
        codes[place_b + (last_a + 1)[group_b]] = id_b + 3 * size_a + np.where(first_b, 0, 1) * size_b
        written = self.written.take(pa.array(codes))
        begins = np.append(0, np.cumsum(_lengths(written)))
        first = np.append(at_a, len(codes))[np.searchsorted(text_a, np.arange(n + 1))]
        return pa.StringArray.from_buffers(n, pa.py_buffer(begins[first].astype(np.int32)), pa.py_buffer(_data(written)))


def _lengths(names: pa.BinaryArray) -> np.ndarray:
    return np.diff(np.frombuffer(names.buffers()[1], np.int32)[names.offset:names.offset + len(names) + 1]).astype(np.int64)


def _data(names: pa.BinaryArray) -> bytes:
    return names.buffers()[2].to_pybytes() if len(names) else b""


def _ends(ids: pa.ListArray, names: pa.BinaryArray) -> pa.Table:
    """Each token's ``text``, ``id``, ``place`` among all tokens and ``end``, in bytes from the start
    of its text; ``total`` counts from the start of the first text."""
    text, token = ids.value_parent_indices().to_numpy(), ids.flatten().to_numpy()
    total = np.cumsum(_lengths(names)[token])
    before = np.append(0, total)[ids.offsets.to_numpy()[:-1]]
    return pa.table({"text": text, "end": total - before[text], "total": total, "id": token, "place": np.arange(len(token))})


@functools.cache
def load_aligner(byte_level_path: str, piece_path: str) -> Aligner:
    """One aligner for each pair of files and Python process."""
    return Aligner(byte_level_path, piece_path)


def align(docs: DataFrame, byte_level_path: str, piece_path: str, text_col: str = "text") -> DataFrame:
    """``docs`` with the alignment of tokenizer A (a byte-level ``tokenizers`` JSON file) and B (a
    ``sentencepiece`` model), both readable on every executor.

    New columns, which replace those of the same names: ``n_a`` and ``n_b`` tokens, ``n_groups``,
    ``n_links`` (overlapping tokens of A and B), ``alignment`` (ids by group, ``a1,a2|b1;a3|b2,b3``),
    ``pairs`` (distinct linked ids, A's times 2^32 plus B's) and ``times`` (links of each pair).
    A null or empty text, and one that a tokenizer doesn't spell exactly, has no tokens. Every
    row is a text of its own.
    """
    @F.arrow_udf(_ALIGNED)
    def aligned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = load_aligner(byte_level_path, piece_path)
        for texts in batches:
            parts = [aligner.align([t or "" for t in part.to_pylist()]) for _, part in array_slices(texts, _SLICE_BYTES)]
            yield pa.concat_arrays(parts) if parts else aligner.align([])

    found = docs.withColumn("_aligned", aligned(F.col(text_col)))
    return found.withColumns({name: F.col(f"_aligned.{name}") for name in _ALIGNED.names}).drop("_aligned")


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = pa.table({"pair": batch.column(0).flatten()}).group_by("pair").aggregate([("pair", "count")])
        yield from pairs.rename_columns(["pair", "texts"]).to_batches()


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair``, ``a_id``, ``b_id``, ``texts`` (how many texts link the two) and ``best`` (whether no
    other token of B is linked with ``a_id`` in more texts) over all rows of :func:`align`."""
    counts = aligned.select("pairs").mapInArrow(_partial_counts, "pair long, texts long").groupBy("pair").agg(F.sum("texts").alias("texts"))
    ids = counts.select("pair", F.shiftright("pair", 32).cast("int").alias("a_id"),
                        F.col("pair").bitwiseAND(0xFFFFFFFF).cast("int").alias("b_id"), "texts")
    # At most as many rows for an id as tokenizer B has tokens.
    return ids.withColumn("best", F.col("texts") == F.max("texts").over(Window.partitionBy("a_id")))


_LOOKED_UP = T.StructType([T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType()),
                           T.StructField("pairs", T.ArrayType(T.LongType())), T.StructField("times", T.ArrayType(T.IntegerType()))])


def _look_up(hot: np.ndarray):
    """Totals over the links whose pair is in ``hot`` (ascending ``pair``, ``texts``, ``best``), and the
    other pairs of each row."""
    @F.arrow_udf(_LOOKED_UP)
    def look_up(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for pairs, times in batches:
            n, row = len(pairs), pairs.value_parent_indices().to_numpy()
            pair, links = pairs.flatten().to_numpy(), times.flatten().to_numpy()
            at = np.minimum(np.searchsorted(hot[0], pair), max(len(hot[0]) - 1, 0))
            known = hot[0][at] == pair if len(hot[0]) else np.zeros(len(pair), bool)

            def total(value: np.ndarray) -> pa.Array:
                sums = np.append(0, np.cumsum(np.where(known, links.astype(np.int64) * value[at], 0))) if len(pair) else np.zeros(1, np.int64)
                return pa.array(np.diff(sums[np.searchsorted(row, np.arange(n + 1))]))

            bounds = pa.array(np.append(0, np.cumsum(np.bincount(row[~known], minlength=n))), pa.int32())
            yield pa.StructArray.from_arrays(
                [total(hot[2]), total(hot[1]), pa.ListArray.from_arrays(bounds, pa.array(pair[~known])),
                 pa.ListArray.from_arrays(bounds, pa.array(links[~known]))], _LOOKED_UP.names)

    return look_up


def with_link_counts(aligned: DataFrame, counts: DataFrame, hot_pairs: int = HOT_PAIRS) -> DataFrame:
    """``aligned`` without ``pairs`` and ``times`` but with ``n_best``, the links whose pair is the best of
    its A token, and ``count_sum``, the sum of ``texts`` over all links. ``counts`` comes from
    :func:`pair_counts`. Rows without tokens have zeros."""
    top = counts.orderBy(F.desc("texts"), "pair").limit(hot_pairs).select("pair", "texts", F.col("best").cast("long")).toPandas()
    hot = top.sort_values("pair").to_numpy(np.int64).reshape(-1, 3).T.copy()
    found = aligned.withColumn("_found", _look_up(hot)("pairs", "times")).drop("pairs", "times")
    found = stored(found.withColumn("_row", F.monotonically_increasing_id()), "linked-texts")
    rare = found.select("_row", F.explode(F.arrays_zip("_found.pairs", "_found.times")).alias("_link"))
    rare = rare.select("_row", F.col("_link.pairs").alias("pair"), F.col("_link.times").alias("_times")).join(counts, "pair")
    rest = rare.groupBy("_row").agg(F.sum(F.when(F.col("best"), F.col("_times"))).alias("_best"),
                                    F.sum(F.col("_times") * F.col("texts")).alias("_sum"))
    add = lambda known, more: F.col(f"_found.{known}") + F.coalesce(more, F.lit(0))
    return found.join(rest, "_row", "left").withColumns(
        {"n_best": add("n_best", "_best"), "count_sum": add("count_sum", "_sum")}).drop("_row", "_found", "_best", "_sum")
