"""Alignments and link counts against a comparison of all token ranges."""

from __future__ import annotations

import os
import random
from bisect import bisect_left
from collections import Counter, defaultdict

import pytest

from meterline.llm import token_alignment
from meterline.sources.sinks import stored


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def libraries(paths):
    import sentencepiece
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(paths[0])
    tokenizer.encode_special_tokens = True
    return tokenizer, sentencepiece.SentencePieceProcessor(model_file=paths[1])


def ranges(ids, names):
    found, at = [], 0
    for i in ids:
        found.append((at, at + len(names[i].as_py()), i))
        at = found[-1][1]
    return found


def by_comparison(text, libraries, aligner):
    """Token counts, groups and links of a text, from every pair of overlapping ranges."""
    a = ranges(libraries[0].encode(" " + text, add_special_tokens=False).ids, aligner.a_bytes)
    b = ranges(libraries[1].encode(text), aligner.b_bytes)
    spelled = [b"".join(names[i].as_py() for _, _, i in side) for side, names in ((a, aligner.a_bytes), (b, aligner.b_bytes))]
    if not text or spelled != [(" " + text).encode()] * 2:
        return 0, 0, "", []
    ends = sorted({end for _, end, _ in a} & {end for _, end, _ in b})
    groups = [[[], []] for _ in ends]
    for side, tokens in enumerate((a, b)):
        for _, end, i in tokens:
            groups[bisect_left(ends, end)][side].append(str(i))
    links = [(i, j) for s, e, i in a for t, f, j in b if s < f and t < e]
    return len(a), len(b), ";".join("|".join(map(",".join, g)) for g in groups), links


def odd_texts():
    rng = random.Random(3)  # made-up snippets that tokenizers treat in special ways
    parts = ["the ", "word's ", "  ", "\n\n", "é", "日本", "x" * 30, "12345", " .!? ", "<|endoftext|>", " ", "  ", "\r\n",
             "<s>", "\t", "🎉", "<0x0A>"]
    return ["".join(rng.choice(parts) for _ in range(rng.randint(0, 30))) for _ in range(150)] + ["a▁b", "nul\x00", "", None]


def test_links_and_counts_equal_a_comparison_of_all_ranges(spark, paths, libraries):
    texts = odd_texts()
    docs = spark.createDataFrame([(i // 2, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    found = stored(token_alignment.align(docs, *paths), "test-alignment")
    aligner = token_alignment.load_aligner(*paths)
    want = {t: by_comparison(t or "", libraries, aligner) for t in texts}
    assert sum(w[0] == 0 for w in want.values()) >= 3 and sum(w[0] > 0 for w in want.values()) > 100
    texts_with = Counter(pair for t in texts for pair in set(want[t][3]))
    best = defaultdict(int)
    for (a, _), n in texts_with.items():
        best[a] = max(best[a], n)
    counts = stored(token_alignment.pair_counts(found), "test-pairs")
    assert {(r.a_id, r.b_id): (r.texts, r.best) for r in counts.collect()} == {
        p: (n, n == best[p[0]]) for p, n in texts_with.items()}
    for hot in (5, 1 << 16):  # nearly all pairs are shuffled, or none
        rows = token_alignment.with_link_counts(found, counts, hot).collect()
        assert len(rows) == len(texts)
        for r in rows:
            n_a, n_b, alignment, links = want[r.text]
            assert (r.n_a, r.n_b, r.alignment, r.n_links) == (n_a, n_b, alignment, len(links))
            assert r.n_groups == (alignment.count(";") + 1 if n_a else 0)
            assert r.n_best == sum(texts_with[p] == best[p[0]] for p in links)
            assert r.count_sum == sum(texts_with[p] for p in links)


def test_odd_and_missing_rows(odd_docs, no_docs, paths):
    found = stored(token_alignment.align(odd_docs, *paths), "test-alignment")
    assert found.where("n_a = 0").count() == odd_docs.where("coalesce(text, '') = ''").count()
    none = stored(token_alignment.align(no_docs, *paths), "test-alignment")
    assert token_alignment.with_link_counts(none, token_alignment.pair_counts(none)).count() == 0
