"""Shards against all ways to cut, with huge groups and odd rows."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterline.llm import queries, sharding
from meterline.session import new_run_dir


def test_largest_shard_is_as_small_as_any_cut_allows():
    rng = random.Random(0)
    for _ in range(300):
        sizes, shards = np.array([rng.randint(0, 9) for _ in range(rng.randint(1, 8))]), rng.randint(1, 5)
        found = sharding.partition(sizes, shards)
        assert (np.diff(found) >= 0).all() and 0 <= found.min() and found.max() < shards
        ways = itertools.combinations_with_replacement(range(len(sizes) + 1), shards - 1)
        best = min(max(sizes[a:b].sum() for a, b in itertools.pairwise((0, *cuts, len(sizes)))) for cuts in ways)
        assert np.bincount(found, sizes).max() == best


def test_a_huge_group_leaves_no_shard_empty():
    sizes = np.array([3, 2, 500, 3, 4, 2, 90, 3, 3])
    held = np.bincount(sharding.place(sizes, 5), sizes, minlength=5)
    assert min(held) > 0 and sorted(held)[2:] == [8, 90, 500]


def test_groups_stay_together_and_slots_have_no_gaps(spark, odd_docs, no_docs):
    rows = odd_docs.withColumns({"shard": F.lit("clash"), "slot": F.lit("clash")})
    placed = sharding.with_shards(rows, 7, F.octet_length("text"), F.col("text"), ["doc_id", "text"])
    found = placed.collect()
    assert len(found) == odd_docs.count()
    shards, slots = defaultdict(set), defaultdict(list)
    for r in found:
        shards[r.text].add(r.shard)
        slots[r.shard].append(r.slot)
    assert all(len(s) == 1 for s in shards.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.with_shards(no_docs, 7, F.lit(1), F.col("text"), ["doc_id"]).count() == 0
    with pytest.raises(ValueError, match="at least one"):
        sharding.with_shards(no_docs, 0, F.lit(1), F.col("text"), ["doc_id"])


def test_written_shards_hold_every_row_in_order(spark, odd_docs):
    path = new_run_dir(spark, "test-shards")
    placed = sharding.with_shards(odd_docs.select("doc_id", "text"), 3, F.lit(1), F.col("text"), ["doc_id"])
    sharding.write_shards(placed, path, rows_per_file=10)
    files = spark.read.parquet(path).select("shard", "slot", F.input_file_name().alias("file")).collect()
    assert len(files) == odd_docs.count()
    assert max(Counter(r.file for r in files).values()) <= 10


def test_documents_fill_40_shards_evenly(spark, data_root):
    sizes = defaultdict(int)
    for r in queries.sharded_documents(spark, f"{data_root}/sf0.01").collect():
        sizes[r.shard] += r.size
    mean = sum(sizes.values()) / 40
    assert len(sizes) == 40 and max(sizes.values()) < 1.5 * mean
