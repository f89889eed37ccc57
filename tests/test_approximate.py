"""The estimating queries stay within their stated error of the exact ones."""

from __future__ import annotations

import math
import os

import pytest

from meterline.operators import fleet, text
from meterline.sources.tables import read_corpus_lines, read_taxi_trips, table_path


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_drivers_per_taxi_within_five_percent(spark, data_root, folder):
    trips = read_taxi_trips(spark, table_path(os.path.join(data_root, folder), "taxi_trips"))
    exact = {r["medallion"]: r["n_drivers"] for r in fleet.drivers_per_taxi(trips).collect()}
    est = {r["medallion"]: r["n_drivers_est"] for r in fleet.approx_drivers_per_taxi(trips).collect()}
    assert set(est) == set(exact)
    for medallion, n in exact.items():
        assert est[medallion] >= 1
        assert abs(est[medallion] - n) <= max(1, math.ceil(0.05 * n))


def check_vocabulary(estimated, counts, k):
    exact = {r["word"]: r["n"] for r in text.vocabulary(counts, k).collect()}
    true_n = {r["word"]: r["n"] for r in counts.collect()}
    kth = sorted(true_n.values(), reverse=True)[min(k, len(true_n)) - 1]
    total = sum(true_n.values())
    rows = estimated.collect()
    assert len(rows) == min(k, len(true_n))
    for r in rows:
        assert abs(r["n_est"] - true_n[r["word"]]) <= 0.01 * true_n[r["word"]]
        assert r["n_est"] <= total
        assert true_n[r["word"]] >= 0.9 * kth
    present = {r["word"] for r in rows}
    assert len(present & set(exact)) >= 0.98 * len(exact)
    ordered = sorted(rows, key=lambda r: (-r["n_est"], r["word"]))
    assert [r["position"] for r in ordered] == list(range(len(rows)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_vocabulary(spark, data_root, folder):
    lines = read_corpus_lines(spark, table_path(os.path.join(data_root, folder), "corpus_lines"))
    counts = text.word_counts(lines)
    check_vocabulary(text.approx_vocabulary(lines, 5000), counts, 5000)


def test_approx_vocabulary_with_tight_summaries(spark, data_root):
    # Summaries far smaller than the vocabulary force the pruning path.
    lines = read_corpus_lines(spark, table_path(os.path.join(data_root, "sf0.01"), "corpus_lines"))
    counts = text.word_counts(lines)
    check_vocabulary(text.approx_vocabulary(lines.repartition(4), 50, capacity=400, candidates=150),
                     counts, 50)
