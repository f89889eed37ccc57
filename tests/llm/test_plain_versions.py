"""Signatures and model scores against plain versions that follow their definitions word by word."""

from __future__ import annotations

import random
import struct
from collections import Counter, defaultdict

import numpy as np
import xxhash

from meterline.llm import fingerprints, language_model, toxicity


def chained_hash(*values):
    """64-bit hash of several values, as Spark's ``xxhash64`` has it; integers are longs."""
    found = 42
    for value in values:
        data = value.encode() if isinstance(value, str) else value if isinstance(value, bytes) else struct.pack("<q", value)
        found = xxhash.xxh64_intdigest(data, seed=found)
    return found


def plain_signature(text):
    words, seen, bins = text.split(), Counter(), defaultdict(list)
    for place in range(len(words)):
        kmer = chained_hash(*words[place:place + fingerprints.KMER]) >> 28
        numbered = chained_hash(kmer, struct.pack("<i", seen[kmer])) >> 28
        seen[kmer] += 1
        bins[numbered >> 30].append((numbered, place))
    least = {b: sorted(sorted(found)[:2], key=lambda item: item[1]) for b, found in bins.items()}
    return sorted(b << 26 | chained_hash(*[n for n, _ in pair]) >> 38 for b, pair in least.items())


def test_signatures_keep_the_two_least_of_each_bin_in_text_order(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["a", "b", "né", "d"], k=n)) for n in (0, 1, 2, 3, 4, 9, 50, 400)]
    texts += [" ".join(str(rng.random()) for _ in range(n)) for n in (5, 70, 900)] + ["same " * 300]
    rows = fingerprints.with_signature(spark.createDataFrame([(t,) for t in texts], "text string"), "text", "s").collect()
    assert {r.text: sorted(r.s) for r in rows} == {t: plain_signature(t) for t in texts}


def test_margins_sum_over_all_pairs_of_terms():
    rng = np.random.default_rng(1)
    model = toxicity.FactorizationMachine(0.3, rng.normal(size=40), rng.normal(size=(40, toxicity.FACTORS)))
    texts = [rng.choice(40, n, replace=False) for n in (0, 1, 2, 15)]
    plain = [model.bias + sum(model.weights[t]) + sum(model.factors[a] @ model.factors[b] for i, a in enumerate(t) for b in t[:i])
             for t in texts]
    doc = np.repeat(np.arange(4), [len(t) for t in texts])
    assert np.allclose(model.margins(doc, np.concatenate(texts).astype(np.int64), 4), plain)


def test_a_training_step_follows_the_slope_of_the_loss():
    rng = np.random.default_rng(2)
    doc, term = np.repeat(np.arange(12), 5), np.concatenate([rng.choice(9, 5, replace=False) for _ in range(12)])
    labels = (rng.random(12) < 0.5).astype(float)
    start = toxicity.fit(doc, term, labels, epochs=0)
    after = toxicity.fit(doc, term, labels, epochs=1, decay=0.0, batch=12)

    def loss():
        margins = start.margins(doc, term, 12)
        return (np.log1p(np.exp(margins)) - labels * margins).sum()

    steps = 0.01 * np.minimum(toxicity.evidence(doc, term, labels) / 10, 3)
    for values, moved in ((start.weights, after.weights), (start.factors, after.factors)):
        for at in np.ndindex(9, *values.shape[1:]):
            change, before = moved[at] - values[at], values[at]
            values[at] = before + 1e-5
            slope = loss()
            values[at] = before - 1e-5
            slope = (slope - loss()) / 2e-5
            values[at] = before
            assert np.isclose(change, -steps[at[0]] * slope, rtol=1e-3, atol=1e-10)


def test_text_scores_are_products_of_class_and_word_shares(spark, monkeypatch):
    monkeypatch.setattr(language_model, "WORD_CLASSES", 6)
    monkeypatch.setattr(language_model, "ENDING_CLASSES", 5)
    monkeypatch.setattr(language_model, "HELD_WORDS", 12)  # the counts of other words are joined
    rng = random.Random(4)
    words = [f"{stem}{end}" for stem in "abcdefgh" for end in ("ing", "ed", "ion", "er", "ly", "est")]
    made_up = [" ".join(rng.choices(words, range(1, 49), k=rng.randint(0, 40))) for _ in range(60)]
    training = spark.createDataFrame([(t,) for t in made_up], "text string")
    asked = [*made_up[:8], "", "never seen zing", made_up[9].upper()]
    rows = language_model.score(spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"), training).collect()

    known = language_model.build_vocabulary(language_model.count_words(training))
    table = language_model.fit(language_model.count_pairs(training, known))
    counts = Counter(w for t in made_up for w in [*t.encode().split(), language_model.END])
    room = Counter()  # of each class: its words, one more for each, and one unseen word
    for word, n in counts.items():
        room[known.class_of(word)] += n + 1
    for r in rows:
        before, total = 0, 0.0
        for word in [*asked[r.doc_id].lower().encode().split(), language_model.END]:
            own = known.class_of(word)
            total += float(table[before, own])
            if own >= len(known.words):
                total += np.log10((counts[word] + 1) / (room[own] + 1))
            before = own
        assert np.isclose(r.score, total, atol=1e-4), asked[r.doc_id]
