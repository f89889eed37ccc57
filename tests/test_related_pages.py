"""Related pages against a comparison of all pairs, on made-up word counts."""

from __future__ import annotations

import math
import random

import pytest

from meterline.operators import related_pages


def related(spark, scratch, counts, vocabulary, k):
    def saved(rows, name):
        rows.write.parquet(f"{scratch}/{name}-{len(counts)}")
        return spark.read.parquet(f"{scratch}/{name}-{len(counts)}")

    rows = spark.createDataFrame([(p, w, n) for p, words in counts.items() for w, n in (words or {None: 1}).items()],
                                 "page_id string, word string, n long")
    pages = saved(related_pages.page_words(rows, spark.createDataFrame([(w,) for w in vocabulary], "word string")), "pages")
    profiles = saved(related_pages.page_profiles(pages, block_profiles=20), "profiles")
    near = saved(related_pages.matches_in_block(profiles, k, len(vocabulary)), "near")
    beyond = related_pages.matches_beyond(profiles, near, k, len(vocabulary))
    found = related_pages.related_pages(pages, profiles, near.union(beyond), k).collect()
    return {(r.page_id, r.rank): (r.related_page_id, r.score) for r in found}


def compared(counts, vocabulary, k):
    weights = {}
    for page, words in counts.items():
        w = {word: n * math.log(len(counts) / sum(word in c for c in counts.values())) for word, n in words.items() if word in vocabulary}
        length = math.sqrt(sum(v * v for v in w.values()))
        weights[page] = {word: v / length for word, v in w.items()} if length else {}
    out = {}
    for page, w in weights.items():
        scores = [(-round(sum(v * u.get(word, 0) for word, v in w.items()), 6), other) for other, u in weights.items() if other != page]
        out |= {(page, i + 1): (other, -s) for i, (s, other) in enumerate(sorted(x for x in scores if x[0] < 0)[:k])}
    return out


@pytest.mark.parametrize("seed,n_pages,n_words", [(1, 150, 400), (2, 80, 12)])
def test_equals_a_comparison_of_all_pairs(spark, scratch, seed, n_pages, n_words):
    rng = random.Random(seed)
    words = [f"W{i}" for i in range(n_words)]
    some = lambda: {rng.choice(words[:1 + int(n_words * rng.random() ** 3)]): rng.randrange(1, 6) for _ in range(rng.randrange(0, 25))}
    counts = {str(i): some() for i in range(n_pages)}
    for i in range(12):  # equal pages, more than fit into the result
        counts[f"copy {i}"] = {"W1": 2, "W3": 1, "W5": 4}
    vocabulary = set(words[:int(n_words * 0.9)])
    found, expected = related(spark, scratch, counts, vocabulary, 4), compared(counts, vocabulary, 4)
    assert {key: page for key, (page, _) in found.items()} == {key: page for key, (page, _) in expected.items()}
    assert all(score == pytest.approx(expected[key][1], abs=2e-6) for key, (_, score) in found.items())


def test_pages_without_telling_words(spark, scratch):
    # "ALL" is on every page and weighs nothing; "RARE" is outside the vocabulary.
    counts = {"1": {"ALL": 3, "A": 1}, "2": {"ALL": 1, "A": 2}, "3": {"ALL": 5}, "4": {"ALL": 1, "B": 1, "RARE": 9}}
    assert related(spark, scratch, counts, {"ALL", "A", "B"}, 5) == {("1", 1): ("2", 1.0), ("2", 1): ("1", 1.0)}
    assert related(spark, scratch, {"1": {}, "2": {}}, {"A"}, 5) == {}


def test_more_pages_do_not_make_more_blocks(spark):
    # Each page is sent to every block.
    pages = spark.range(20_000).selectExpr("CAST(id AS string) AS page_id", "CAST(CAST(id AS string) AS binary) AS profile",
                                           "array(named_struct('place', CAST(id % 50 AS int), 'weight', 1.0D)) AS words")
    assert related_pages.page_profiles(pages).select("block").distinct().count() == related_pages.BLOCKS


def test_pages_of_any_length_share_weights(spark):
    # Divided by the length of its page, nearly each weight would be a number of its own, and these are sent often.
    pages = spark.createDataFrame([("1", b"a", [(0, 3.0), (1, 4.0)]), ("2", b"b", [(0, 3.0)])],
                                  "page_id string, profile binary, words array<struct<place int, weight double>>")
    found = related_pages.page_profiles(pages).select("first_page", "weights", "length").collect()
    assert {tuple(r)[0]: tuple(r)[1:] for r in found} == {"1": ([3.0, 4.0], 5.0), "2": ([3.0], 3.0)}
