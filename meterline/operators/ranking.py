"""Deterministic top-k.

Every ranking orders by its score and then by key columns, so ties always resolve the
same way. ``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: each task keeps
its own k best rows and only those reach the final merge, so no full sort happens. The
1-based rank is numbered afterwards over the k surviving rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``, with a 1-based ``rank`` column first."""
    if k <= 0:
        raise ValueError("k must be positive")
    best = df.orderBy(*order).limit(k)
    numbered = best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return numbered.select(rank_col, *df.columns)


def top_k_per_group(df: DataFrame, k: int, group: list[str], order: list[Column],
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group, ranked 1..k within it.

    A ``row_number() <= k`` filter is planned with a partial window group limit before
    the shuffle, so each task forwards at most k rows per group and a hot group cannot
    flood a single reducer.
    """
    window = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(window))
    return ranked.filter(F.col(rank_col) <= k)


# Steps meet blocks by nodes of at most 2**10 steps, so no join key gathers more of them.
_KEY_LEVEL = 10


def _pow2(level: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), level)


def _shr(value: Column, bits: Column) -> Column:
    return F.call_function("shiftright", value, bits)


def _dyadic_cover(start: Column, end: Column, top_level: int) -> Column:
    """Maximal aligned blocks ``[i * 2**l, (i + 1) * 2**l)`` inside ``[start, end)``.

    Returns an array of ``struct(level, node)``. Blocks are aligned at step 0, so two
    intervals share a block only if both contain it; each level contributes at most its
    first and last inside block, so an interval yields O(log(length)) blocks.
    """
    length = end - start
    levels = F.filter(F.sequence(F.lit(0), F.lit(top_level)),
                      lambda lv: _pow2(lv) <= length)

    def blocks(lv: Column) -> Column:
        size = _pow2(lv)
        first = F.floor((start + size - 1) / size).cast("long")
        last = (F.floor(end / size) - 1).cast("long")

        def maximal(i: Column) -> Column:
            parent_start = _shr(i, F.lit(1)) * size * 2
            parent_inside = (parent_start >= start) & (parent_start + size * 2 <= end)
            return (first <= last) & ~parent_inside

        pair = F.array_distinct(F.array(first, last))
        kept = F.filter(pair, maximal)
        return F.transform(kept, lambda i: F.struct(lv.alias("level"), i.alias("node")))

    return F.flatten(F.transform(levels, blocks))


def top_k_timeline(changes: DataFrame, key: str, step_from: int, step_to: int, k: int,
                   base: DataFrame | None = None, rank_col: str = "rank",
                   key_level: int = _KEY_LEVEL) -> DataFrame:
    """Top ``k`` keys by running value at every integer step in ``[step_from, step_to]``.

    ``changes`` holds ``key, step, delta``: the key's value grows by ``delta`` at ``step``
    and stays until its next change. ``base`` (``key, value``) gives values already in
    effect before ``step_from``. Ties break by key. Returns ``step, rank, key, value``.

    Each key's value is a step function: one interval per change. Every interval is cut
    into its maximal dyadic blocks, and each block keeps only its ``k`` best intervals
    (a per-group limit applied before the shuffle). A step's leaderboard is the best
    ``k`` among the blocks on its path to the root, which hold every key's value there
    exactly once. Blocks above ``key_level`` are few and hold at most ``k`` rows each; they
    are copied to the nodes of that level below them, so steps never gather at a few
    nodes near the root. Work is linear in the number of changes times the log of the span,
    never keys x steps.
    """
    # A change before the span is in effect at its start; one after it changes nothing there.
    deltas = changes.select(key, F.greatest(F.col("step").cast("long"), F.lit(step_from))
                            .alias("step"), F.col("delta").cast("long").alias("delta"))
    deltas = deltas.filter(F.col("step") <= step_to)
    if base is not None:
        deltas = deltas.unionByName(base.select(key, F.lit(step_from).cast("long").alias("step"),
                                                F.col("value").cast("long").alias("delta")))
    # Several changes of one key at one step need no pre-sum (and no shuffle for it): the
    # range frame sums all of them into the value at that step, and all but the last of
    # them get a zero-length interval, which yields no block.
    by_key = Window.partitionBy(key).orderBy("step")
    intervals = deltas.select(
        key,
        F.col("step").alias("start"),
        F.lead("step", 1, step_to + 1).over(by_key).alias("end"),
        F.sum("delta").over(by_key.rangeBetween(Window.unboundedPreceding, 0)).alias("value"),
    ).filter(F.col("end") > F.col("start"))
    # A block lies inside one interval, hence inside the span: no level above the span's
    # length can hold one.
    top_level = max(step_to + 1 - step_from, 1).bit_length() - 1
    blocks = intervals.select(key, "value", F.explode(_dyadic_cover(F.col("start"), F.col("end"), top_level))
                              .alias("block"))
    blocks = blocks.select(key, "value", "block.level", "block.node")
    best_blocks = top_k_per_group(blocks, k, ["level", "node"],
                                  [F.desc("value"), F.asc(key)], rank_col="_r").drop("_r")
    above = F.greatest(F.col("level") - key_level, F.lit(0))
    below = F.sequence(F.col("node") * _pow2(above), (F.col("node") + 1) * _pow2(above) - 1)
    best_blocks = best_blocks.select(key, "value", F.least("level", F.lit(key_level)).alias("level"),
                                     F.explode(below).alias("node"))
    steps = changes.sparkSession.range(step_from, step_to + 1).select(F.col("id").alias("step"))
    paths = steps.select("step", F.explode(F.sequence(F.lit(0), F.lit(min(top_level, key_level)))).alias("level"))
    paths = paths.select("step", "level", _shr(F.col("step"), F.col("level")).alias("node"))
    candidates = paths.join(best_blocks, ["level", "node"], "inner")
    ranked = top_k_per_group(candidates, k, ["step"], [F.desc("value"), F.asc(key)], rank_col)
    return ranked.select("step", F.col(rank_col).cast("int").alias(rank_col), key, "value")
