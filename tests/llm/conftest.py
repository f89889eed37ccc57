"""Small document tables with odd rows, invented for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, kept string, n_tokens string, row string, bands string"


def sentence(rng: random.Random, stems: str, n: int) -> str:
    return " ".join("".join(rng.choice(stems.split()) for _ in range(rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Two invented languages, nulls in every column, empty and very long texts, repeated
    rows and ids, near copies, and extra columns named like result columns."""
    rng = random.Random(4)
    one, two = "the and ing ore wh th ess", "der sch ung keit ü ein ach"
    rows = [(i, sentence(rng, one if i % 3 else two, rng.randint(20, 90)), "aa" if i % 3 else "bb", f"s{i % 4}")
            for i in range(60)]
    long = sentence(rng, one, 9000)
    words = rows[7][1].split()
    rows += [(60, None, "aa", "s1"), (61, "", "aa", None), (62, " \t\n ", None, "s1"), (None, rows[3][1], "aa", "s0"),
             (None, None, None, None), (63, "12 34 !!", "aa", "s2"), (64, long, "aa", "s0"), (65, long + " more", "aa", "s0"),
             (66, rows[5][1], "bb", "s9"), (8, rows[8][1], rows[8][2], rows[8][3]), (67, "x" * 70_000, None, "s2"),
             (68, " ".join([*words[:-1], "changed"]), "aa", "s3"), (69, "a b", "aa", "s3"), (70, "A B", "aa", "s3")]
    return [(*row, None, "clash", None, "clash", "clash", None) for row in rows]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
