"""Shards of nearly equal size that never split a group, such as the copies of a text.

Rows are ordered by a hash of their group, so a shard is a mixture of the whole corpus, and
the leading bits of the hash put the groups into a fixed number of atomic blocks. Shards are
stretches of that order. A binary search finds the smallest capacity with which they hold
all blocks: a capacity is feasible if filling one shard after another, each as far as it
goes, needs no more shards than there are. The order is then cut so that no shard exceeds
that capacity and each ends as near to its equal share as this allows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.sources.sinks import stored

#: Leading hash bits that name a block: 65,536 blocks, of which the driver knows the sizes.
BLOCK_BITS = 16
#: Parts in which the rows of a shard are numbered.
NUMBERING_PARTS = 1024


def _cuts(ends: np.ndarray, capacity: int, shards: int) -> list[int] | None:
    """How many blocks lie before the end of each shard if each is filled as far as it goes;
    None if some are left over. ``ends`` are running sums of the block sizes."""
    cuts, held = [], 0
    for _ in range(shards):
        upto = int(np.searchsorted(ends, held + capacity, side="right"))
        cuts.append(upto)
        held = int(ends[upto - 1]) if upto else 0
    return cuts if cuts[-1] == len(ends) else None


def partition(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each block, such that the largest shard is as small as stretches of
    consecutive blocks allow."""
    if not len(sizes):
        return np.zeros(0, np.int64)
    ends = np.cumsum(sizes, dtype=np.int64)
    low, high = max(int(sizes.max()), -(-int(ends[-1]) // shards)), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if _cuts(ends, middle, shards) else (middle + 1, high)
    # Filled from the end, the later shards hold this many blocks at most.
    later = [0, *_cuts(np.cumsum(sizes[::-1], dtype=np.int64), low, shards)]
    centres, cuts, held = ends - sizes / 2, [], 0
    for i in range(1, shards + 1):
        share = int(np.searchsorted(centres, int(ends[-1]) * i / shards))
        most = int(np.searchsorted(ends, held + low, side="right"))
        cuts.append(min(max(share, len(sizes) - later[shards - i]), most))
        held = int(ends[cuts[-1] - 1]) if cuts[-1] else 0
    return np.searchsorted(cuts, np.arange(len(sizes)), side="right")


def place(sizes: np.ndarray, shards: int) -> np.ndarray:
    """:func:`partition` with a shard of its own for every block larger than an equal share of what
    is left. One huge group would otherwise set a capacity that leaves other shards empty."""
    shard = np.full(len(sizes), -1, np.int64)
    taken = 0
    for at in np.argsort(-sizes, kind="stable"):
        left = shards - taken
        if left < 2 or sizes[at] * left <= sizes[shard < 0].sum():
            break
        shard[at] = taken
        taken += 1
    rest = shard < 0
    shard[rest] = taken + partition(sizes[rest], shards - taken)
    return shard


def with_shards(docs: DataFrame, shards: int, size: Column, group: Column, order: list[str]) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot``, its place in the shard (gapless from 0), which
    replace columns of those names.

    ``size`` is a row's weight (a null one counts 0). Rows of equal ``group``, null included, share
    a shard, even if one group has most of the rows. ``order`` names the columns that decide the
    slots within parts of a shard; rows that agree in all of them may swap slots when run again.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    block = F.shiftrightunsigned(F.xxhash64(group), 64 - BLOCK_BITS).cast("int")
    part = F.pmod(F.xxhash64(*order), F.lit(NUMBERING_PARTS)).cast("int")
    rows = stored(docs.drop("shard", "slot").withColumns({"_size": F.coalesce(size.cast("long"), F.lit(0)), "_block": block, "_part": part}),
                  "shard-rows")
    # At most 2 ** BLOCK_BITS rows, however many documents there are.
    blocks = rows.groupBy("_block").agg(F.sum("_size").alias("size")).orderBy("_block").toPandas()
    placed = np.stack([blocks["_block"].to_numpy(np.int64), place(blocks["size"].to_numpy(np.int64), shards)], 1)
    shard_of = rows.sparkSession.createDataFrame(placed.tolist(), "_block int, shard int")
    known = rows.join(F.broadcast(shard_of), "_block")
    counts = known.groupBy("shard", "_part").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    own = F.row_number().over(Window.partitionBy("shard", "_part").orderBy(*order)) - 1
    # At most NUMBERING_PARTS rows a shard.
    numbered = known.withColumn("_own", own).join(F.broadcast(starts), ["shard", "_part"])
    return numbered.select(*docs.drop("shard", "slot").columns, "shard", (F.col("_start") + F.col("_own")).alias("slot"))


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write the rows as Parquet files in a folder per shard (``shard=N``), each file a stretch of
    the shard's slots in their order."""
    stretch = F.floor(F.col("slot") / rows_per_file)
    files = sharded.repartition("shard", stretch).sortWithinPartitions("shard", "slot")
    files.write.option("maxRecordsPerFile", rows_per_file).partitionBy("shard").parquet(path)
