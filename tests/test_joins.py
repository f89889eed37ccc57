"""Facts joined to rows with hot, rare, unknown and null keys."""

from __future__ import annotations

from collections import Counter

import pytest

from meterline.operators.joins import with_facts


@pytest.mark.parametrize("count_col", [None, "n"])
def test_every_row_gets_its_fact(spark, count_col):
    keys = ["hot"] * 3000 + [None] * 500 + [f"k{i}" for i in range(1500)] + ["unknown"]
    rows = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "id long, key string").repartition(7)
    counts = {k: n for k, n in Counter(keys).items() if k != "unknown"}
    facts = spark.createDataFrame([(k, n, f"fact of {k}") for k, n in counts.items()], "name string, n long, fact string")
    found = with_facts(rows, "key", facts, "name", 8, count_col)
    assert found.columns == ["id", "key", "n", "fact"]
    assert sorted((r.id, r.fact) for r in found.collect()) == [
        (i, None if k == "unknown" else f"fact of {k}") for i, k in enumerate(keys)]
