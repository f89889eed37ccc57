"""The pages most alike in their use of words.

A page is a vector of word weights of length 1, and the likeness of two pages is their product. Pages
with equal words share one profile, so copies are compared once. Profiles are dealt into blocks, and each
is first compared with its own block: the last of the best found there sets a bound that any better match
must reach. Then every two blocks meet once, for the profiles of both. Each vector is sent once to
every other block, and the number of blocks stays the same until they are full, so what is sent grows with
the number of pages, though the comparing grows with its square.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.operators.joins import with_facts
from meterline.operators.ranking import top_k_per_group

BLOCKS = 24
#: More blocks are made when these would hold more profiles. A task holds two blocks.
BLOCK_PROFILES = 16_384
#: Profiles of a block that are compared at a time.
_TILE = 1024
#: Scores are rounded to six decimals, and those equal then are ranked by page.
_DECIMALS, _STEP = 6, 1.1e-6


def page_words(counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``page_id, profile, words``: each page's words in the vocabulary, from the rarest on, with their weight
    ``n * ln(pages / pages with the word)``, from :func:`~meterline.operators.pages.page_word_counts`.

    ``profile`` is equal for pages with equal words. Words on every page weigh nothing and are left out, and
    so are pages without other words."""
    known = counts.join(F.broadcast(vocabulary.select("word")), "word")  # as many rows as the vocabulary has
    total = counts.agg(F.count_distinct("page_id").alias("_total"))
    spread = known.groupBy("word").agg(F.count(F.lit(1)).alias("_pages")).join(F.broadcast(total)).where("_pages < _total")
    # One row per word of the vocabulary, so neither the window nor the broadcast grows with the corpus.
    rarity = spread.select("word", F.row_number().over(Window.orderBy("_pages", "word")).alias("place"),
                           F.log(F.col("_total") / F.col("_pages")).alias("_rarity"))
    word = F.struct("place", (F.col("n") * F.col("_rarity")).alias("weight"))
    pages = known.join(F.broadcast(rarity), "word").groupBy("page_id").agg(F.array_sort(F.collect_list(word)).alias("words"))
    return pages.select("page_id", F.unhex(F.sha2(F.col("words").cast("string"), 256)).alias("profile"), "words")


def page_profiles(pages: DataFrame, block_profiles: int = BLOCK_PROFILES) -> DataFrame:
    """``profile, first_page, n_pages, places, weights, length, block, n_blocks`` of each profile among :func:`page_words`.

    There are ``BLOCKS`` blocks, or as many more as it takes to hold about ``block_profiles`` each. Weights are
    not yet divided by the ``length``: so many pages share them, and they compress well when they are sent."""
    profiles = pages.groupBy("profile").agg(F.min("page_id").alias("first_page"), F.count(F.lit(1)).alias("n_pages"),
                                            F.any_value("words").alias("words"))
    length = F.sqrt(F.aggregate("words", F.lit(0.0), lambda total, w: total + w.weight * w.weight))
    n_blocks = F.greatest(F.lit(BLOCKS), F.ceil(F.count_distinct("profile") / block_profiles)).cast("int")
    # The number of blocks is a single row.
    return profiles.withColumn("length", length).join(F.broadcast(pages.agg(n_blocks.alias("n_blocks")))).select(
        "profile", "first_page", "n_pages", F.col("words.place").alias("places"),
        F.col("words.weight").alias("weights"), "length",
        F.pmod(F.xxhash64("profile"), "n_blocks").cast("int").alias("block"), "n_blocks")


class _Vectors:
    """The vectors of a block in the order of their first pages, kept sparse."""

    def __init__(self, block: pa.Table, width: int):
        self.rows, self.width = block.sort_by("first_page"), width
        places, weights = (self.rows[name].combine_chunks() for name in ("places", "weights"))
        self.starts = np.append(0, np.cumsum(places.value_lengths().to_numpy(zero_copy_only=False), dtype=np.int64))
        self.places, self.weights = places.flatten().to_numpy(), weights.flatten().to_numpy()
        self.lengths = self.rows["length"].to_numpy()

    def tiles(self) -> list[slice]:
        n = self.rows.num_rows
        return [slice(i, min(i + _TILE, n)) for i in range(0, n, _TILE)]

    def matrix(self, tile: slice, kind: type) -> np.ndarray:
        out = np.zeros((tile.stop - tile.start, self.width), kind)
        words = slice(self.starts[tile.start], self.starts[tile.stop])
        rows = np.repeat(np.arange(len(out)), np.diff(self.starts[tile.start:tile.stop + 1]))
        out[rows, self.places[words]] = self.weights[words] / self.lengths[tile][rows]
        return out

    def products(self, rows: np.ndarray, matrix: np.ndarray, others: np.ndarray) -> np.ndarray:
        """The vector of each of ``rows`` times the row of ``matrix`` beside it in ``others``."""
        out = np.empty(len(rows))
        for at in range(0, len(rows), _TILE):
            some = slice(at, at + _TILE)
            starts = self.starts[rows[some]]
            sizes = self.starts[rows[some] + 1] - starts
            pair = np.repeat(np.arange(len(sizes)), sizes)
            words = np.arange(len(pair)) + (starts - np.cumsum(sizes) + sizes)[pair]
            weights = self.weights[words] / self.lengths[rows[some]][pair]
            out[some] = np.bincount(pair, weights * matrix[others[some][pair], self.places[words]], len(sizes))
        return out


def _pairs(a: _Vectors, b: _Vectors, bound: Callable[[np.ndarray, slice, slice], np.ndarray]) -> Iterator[tuple[np.ndarray, ...]]:
    """Rows of ``a``, rows of ``b`` and their rounded scores wherever these may reach the bound, tile by tile.

    Single precision finds the pairs, less what its rounding can amount to, and double precision scores them."""
    exact = 1 - (a.width + 2) * 2.0**-23
    for rows in a.tiles():
        matrix = a.matrix(rows, np.float64)
        single = matrix.astype(np.float32)
        for columns in b.tiles():
            rough = single @ b.matrix(columns, np.float32).T
            least = np.maximum(bound(rough, rows, columns) - _STEP, 3e-7) * exact
            i, j = np.nonzero(rough >= least.astype(np.float32))
            yield i + rows.start, j + columns.start, np.round(b.products(j + columns.start, matrix, i), _DECIMALS)


class _Best:
    """The ``k`` best matches of each row so far; ties by first page."""

    def __init__(self, k: int):
        self.k, self.found = k, (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))

    def add(self, rows: np.ndarray, others: np.ndarray, scores: np.ndarray) -> None:
        rows, others, scores = map(np.concatenate, zip(self.found, (rows, others, scores), strict=True))
        order = np.lexsort((others, -scores, rows))
        order = order[scores[order] > 0]
        ranked = rows[order]
        order = order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < self.k]
        self.found = rows[order], others[order], scores[order]

    def table(self, mine: pa.Table, others: pa.Table) -> pa.Table:
        rows, found = (pa.array(i) for i in self.found[:2])
        return pa.table({"profile": mine["profile"].take(rows), "other": others["profile"].take(found),
                         "first_page": others["first_page"].take(found), "score": self.found[2]})


_MATCH = "profile binary, other binary, first_page string, score double"


def matches_in_block(profiles: DataFrame, k: int, n_words: int) -> DataFrame:
    """``profile, other, first_page, score``: the ``k + 1`` best matches of each profile in its own block,
    itself included. ``n_words`` is the size of the vocabulary."""
    def compare(block: pa.Table) -> pa.Table:
        vectors, best = _Vectors(block, n_words + 1), _Best(k + 1)
        bounds = np.zeros((block.num_rows, 1), np.float32)

        def bound(rough: np.ndarray, rows: slice, columns: slice) -> np.ndarray:
            if rough.shape[1] > k:
                last = rough.shape[1] - k - 1
                bounds[rows] = np.maximum(bounds[rows], np.partition(rough, last, axis=1)[:, last:last + 1])
            return bounds[rows]

        for pairs in _pairs(vectors, vectors, bound):
            best.add(*pairs)
        return best.table(vectors.rows, vectors.rows)

    return profiles.select("block", "profile", "first_page", "places", "weights", "length").groupBy("block").applyInArrow(compare, _MATCH)


def matches_beyond(profiles: DataFrame, near: DataFrame, k: int, n_words: int) -> DataFrame:
    """Matches in all other blocks that may be better than the last of ``near``, from :func:`matches_in_block`."""
    bounds = near.groupBy("profile").agg(F.when(F.count(F.lit(1)) > k, F.min("score")).otherwise(0.0).alias("bound"))
    other = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("_other")
    sent = profiles.join(bounds, "profile").select("block", "profile", "first_page", "places", "weights", "length", "bound", other).where(
        "block <> _other").withColumns({"_low": F.least("block", "_other"), "_high": F.greatest("block", "_other")}).drop("_other")

    def compare(key: tuple[pa.Scalar, ...], both: pa.Table) -> pa.Table:
        low, high = (_Vectors(both.filter(pa.compute.equal(both["block"], block)), n_words + 1) for block in key)
        of_low, of_high = (v.rows["bound"].to_numpy() for v in (low, high))
        best_of_low, best_of_high = _Best(k + 1), _Best(k + 1)
        for i, j, scores in _pairs(low, high, lambda _, rows, columns: np.minimum(of_low[rows, None], of_high[columns])):
            for best, mine, others, bound in ((best_of_low, i, j, of_low), (best_of_high, j, i, of_high)):
                good = scores >= bound[mine]
                best.add(mine[good], others[good], scores[good])
        return pa.concat_tables([best_of_low.table(low.rows, high.rows), best_of_high.table(high.rows, low.rows)])

    return sent.groupBy("_low", "_high").applyInArrow(compare, _MATCH)


def related_pages(pages: DataFrame, profiles: DataFrame, matches: DataFrame, k: int = 5) -> DataFrame:
    """``page_id, rank, related_page_id, score``: the ``k`` other pages with the highest rounded score, ties
    by id, from the matches in all blocks. Scores that round to 0 are left out."""
    best = top_k_per_group(matches, k + 1, ["profile"], [F.desc("score"), F.asc("first_page")])
    # A profile's first k + 1 pages are all that can count, one of them being the page itself.
    members = top_k_per_group(pages.select(F.col("profile").alias("other"), "page_id"), k + 1, ["other"], [F.asc("page_id")])
    found = best.select("profile", "other", "score").join(members.select("other", "page_id"), "other")
    entry = F.struct((-F.col("score")).alias("score"), "page_id")
    lists = found.groupBy("profile").agg(F.slice(F.array_sort(F.collect_list(entry)), 1, k + 1).alias("_found"))
    lists = lists.join(profiles.select("profile", "n_pages"), "profile").withColumnRenamed("profile", "_profile")
    listed = with_facts(pages.select("page_id", "profile"), "profile", lists, "_profile", count_col="n_pages")
    others = F.slice(F.filter("_found", lambda f: f.page_id != F.col("page_id")), 1, k)
    rows = listed.select("page_id", F.posexplode(others).alias("_i", "_other"))
    return rows.select("page_id", (F.col("_i") + 1).alias("rank"), F.col("_other.page_id").alias("related_page_id"),
                       (-F.col("_other.score")).alias("score"))
