"""Each operator against a brute-force version, a round trip or held-out rows."""

from __future__ import annotations

import base64
import bisect
import hashlib
import itertools
import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterline.llm import (
    fingerprints,
    language_id,
    language_model,
    mixing,
    near_duplicates,
    packing,
    quality_rules,
    queries,
    token_counts,
    toxicity,
    web_archive,
)
from meterline.session import new_run_dir
from meterline.sources.sinks import stored


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def texts_of(rows):
    return [(r[1] or "").encode() for r in rows]


# Quality rules


def test_repeated_words_equal_a_count_of_windows():
    rng = random.Random(1)
    for _ in range(200):
        words = [rng.choice([b"a", b"b"]) for _ in range(rng.randint(0, 40))]
        windows = Counter(tuple(words[i:i + 4]) for i in range(len(words) - 3))
        inside = {j for i in range(len(words) - 3) if windows[tuple(words[i:i + 4])] > 1 for j in range(i, i + 4)}
        assert quality_rules.repeated_words(words, 4) == len(inside)


def test_quality_keeps_every_row_and_measures_whole_texts(odd_docs, odd_rows, no_docs):
    rows = quality_rules.judge(odd_docs).collect()
    assert Counter(r.n_words for r in rows) == Counter(len(t.split()) for t in texts_of(odd_rows))
    assert all(not r.kept for r in rows if r.n_words < quality_rules.MIN_WORDS)
    assert all(r.kept for r in rows if not r.suspect)
    assert quality_rules.judge(no_docs).count() == 0


def test_small_hosts_are_shrunk_towards_the_rest(spark):
    hosts = [(f"good{i}", i % 2 == 0 and j < 10) for i in range(20) for j in range(50)] + [
        ("bad", j < 40) for j in range(50)] + [("tiny", True)]
    rates = {r._host: r.host_rate for r in quality_rules.host_rates(
        spark.createDataFrame(hosts, "h string, suspect boolean"), "h").collect()}
    assert rates["good1"] < 0.05 and rates["bad"] > 0.6 and 0.12 < rates["tiny"] < 0.5


def test_broken_documents_fail_in_clean_hosts_and_borderline_ones_in_bad_hosts(spark):
    words = [f"word{i}" for i in range(100)]
    # Invented texts: clean ones, and some with symbols or repeated lines added.
    with_symbols = lambda n: " ".join([w + "#" * (i < n) for i, w in enumerate(words)])
    lines = lambda n: "\n".join([" ".join(words), *["again"] * (n + 1)])
    odd = {"clean": " ".join(words), "few": with_symbols(5), "borderline": with_symbols(15), "dense": with_symbols(30),
           "lines": lines(4), "many lines": lines(8)}
    rows = [(name, host, text) for host in ("good", "bad") for name, text in odd.items()]
    rows += [("filler", "good", odd["clean"])] * 200 + [("filler", "bad", "too short")] * 200
    judged = quality_rules.judge(spark.createDataFrame(rows, "name string, source string, text string"))
    kept = {(r.source, r.name) for r in judged.where("kept").collect()}
    assert kept == {("good", n) for n in ("filler", "clean", "few", "borderline", "lines")} | {("bad", "clean"), ("bad", "few")}


# Languages


def test_best_path_equals_the_best_of_all_paths():
    rng = np.random.default_rng(0)
    lengths = [1, 5, 3, 6]
    doc = np.repeat(np.arange(4), lengths)
    scores = rng.normal(0, 3, (len(doc), 3)).astype(np.float32)
    path = language_id.best_path(scores.copy(), doc, 2.0)
    value = lambda s, p: sum(s[i, x] for i, x in enumerate(p)) - 2.0 * sum(a != b for a, b in itertools.pairwise(p))
    for d in range(4):
        own = scores[doc == d]
        best = max(value(own, p) for p in itertools.product(range(3), repeat=len(own)))
        assert value(own, path[doc == d]) == pytest.approx(best, abs=1e-4)


def test_languages_of_unseen_and_mixed_texts(spark, odd_docs, no_docs):
    model = language_id.train(odd_docs.where("doc_id % 5 > 0"))
    found = language_id.identify(odd_docs, model).collect()
    assert len(found) == odd_docs.count()
    held = [r for r in found if r.doc_id is not None and r.doc_id < 60 and r.doc_id % 5 == 0]
    assert all(r.lang_pred == r.lang for r in held)
    assert all(r.lang_pred == "und" and r.lang_score == 0 for r in found if not any(c.isalpha() for c in r.text or ""))
    mixed = next(r.text for r in held if r.lang == "aa") + " " + next(r.text for r in held if r.lang == "bb")
    spans = language_id.identify(spark.createDataFrame([(mixed,)], "text string"), model).first().lang_spans
    assert [s.lang for s in spans] == ["aa", "bb"]
    assert language_id.identify(odd_docs, language_id.train(no_docs)).where("lang_pred <> 'und'").count() == 0


# Language model


def test_model_probabilities_add_up_and_base_is_exact(odd_docs, odd_rows, no_docs):
    assert np.allclose((10.0 ** language_model.fit(np.random.default_rng(0).integers(0, 9, (20, 20)))).sum(1), 1, atol=1e-4)
    training = odd_docs.where("doc_id % 3 > 0")
    counts = Counter(w for r in odd_rows if r[0] and r[0] % 3 for w in [*(r[1] or "").encode().lower().split(), b""])
    total = sum(counts.values()) + len(counts) + 1
    rows = language_model.score(odd_docs, training).collect()
    want = sorted((len(t.split()) + 1, round(sum(math.log10((counts[w] + 1) / total) for w in [*t.lower().split(), b""]), 4))
                  for t in texts_of(odd_rows))
    assert sorted((r.n_tokens, round(r.base_score, 4)) for r in rows) == want
    assert language_model.score(no_docs, training).count() == 0
    assert language_model.score(odd_docs, no_docs).where("n_known > 0").count() == 0


# Packing and token counts


def test_pieces_cover_documents_and_fill_sequences(odd_docs, odd_rows, no_docs):
    path = tokenizer_path("word_bpe_49k.json")
    tokenizer = token_counts.load_tokenizer(path)
    sizes = {"sequence_tokens": 256, "group_tokens": 4096}
    packed = packing.pack(odd_docs, path, 2, **sizes)
    rows = packed.collect()
    assert sorted(map(str, packing.pack(odd_docs, path, 2, with_ids=False, **sizes).collect())) == sorted(
        map(str, packed.drop("ids").collect()))
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 256 and end & (end - 1) == 0
    whole = [np.array([*tokenizer.encode(t.decode(), add_special_tokens=False).ids, 2], "<u4") for t in texts_of(odd_rows)]
    assert sum(r.length for r in rows) == sum(map(len, whole))
    own = {row[0]: ids for row, ids in zip(odd_rows, whole, strict=True) if row[0] not in (None, 8)}
    for r in rows:
        if r.doc_id in own:
            ids = own[r.doc_id]
            assert (r.doc_tokens, r.ids_crc32) == (len(ids), zlib.crc32(ids[r.start:r.start + r.length].tobytes()))
            assert r.ids == ids[r.start:r.start + r.length].tolist()
    assert packing.pack(no_docs, path, 2).count() == 0


def test_documents_go_to_the_cheapest_sequence_with_room():
    rng = random.Random(5)
    for _ in range(100):
        lengths, size = [rng.randint(1, 90) for _ in range(rng.randint(1, 30))], 64
        room = packing.capacities(sum(lengths), size)
        held, cost, want = [0] * len(room), [0.0] * len(room), []
        for doc in sorted(range(len(lengths)), key=lambda d: -lengths[d]):
            start, left = 0, lengths[doc]
            while left:
                fits = [i for i, r in enumerate(room) if r - held[i] >= left and left <= size]
                to = min(fits, key=lambda i: cost[i]) if fits else max(range(len(room)), key=lambda i: room[i] - held[i])
                take = min(left, room[to] - held[to])
                want.append((doc, start, take, to, held[to]))
                held[to] += take
                cost[to] += take + packing.PAIR_COST * take**2
                start, left = start + take, left - take
        assert packing.assign(lengths, size) == want and held == room


def test_word_encoder_equals_the_tokenizer():
    tokenizer = token_counts.load_tokenizer(tokenizer_path("word_bpe_49k.json"))
    texts = ["It's A. TEST., 3.5, x)., (a),b .. ", "a<|endoftext|>b <|ENDOFTEXT|>.", "ΑΣ. é́,  x y.", ""]
    got = packing.WordEncoder(tokenizer).encode([t.encode() for t in texts])
    assert [np.frombuffer(g, "<u4").tolist() for g in got] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_word_encoder_looks_up_a_repeated_word_once():
    class Counted(dict):
        lookups = 0

        def __getitem__(self, word):
            self.lookups += 1
            return super().__getitem__(word)

        def get(self, word):
            self.lookups += 1
            return super().get(word)

    tokenizer = token_counts.load_tokenizer(tokenizer_path("word_bpe_49k.json"))
    encoder = packing.WordEncoder(tokenizer)
    encoder.known = Counted()
    text = "One word, and another word. " * 500
    want = np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    assert encoder.encode([text.encode()] * 20) == [want] * 20
    assert encoder.known.lookups < 20  # of 50,000 words


def test_spliced_chunks_count_as_the_whole_text():
    path = tokenizer_path("byte_bpe_50k.json")
    tokenizer = token_counts.load_tokenizer(path)
    whole = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
    rng = random.Random(3)
    parts = ["the ", "word's ", "  ", "\n\n", "é", "日本", "x" * 90, "12345", " .!? ", "<|endoftext|>", "\u2003", "and more ", "'", "s", "。", "\x1c"]
    for i in range(200):
        text = "".join(rng.choice(parts[:2] + parts if i % 2 else parts) for _ in range(rng.randint(50, 400)))
        assert token_counts.TokenCounter(path, 200, 40).count(text) == whole(text)
    for endless in ("ab" * 2000, "日本語" * 2000, " " * 5000, ("x" * 900 + " ") * 9, "word " + "é" * 3000 + " word" * 300):
        assert token_counts.TokenCounter(path, 300, 20).count(endless) == whole(endless)


@pytest.mark.parametrize("sentence", ["日本語の文章", "日本語の文章、"])
def test_text_without_spaces_takes_linear_time(sentence):
    counter = token_counts.TokenCounter(tokenizer_path("byte_bpe_50k.json"))
    encoded = []  # characters that were encoded, which unlike seconds don't depend on the machine
    encode = counter._encode
    counter._encode = lambda text: encoded.append(len(text)) or encode(text)
    text = sentence * (1_000_000 // len(sentence))
    assert counter.count(text) == len(encode(text))
    assert sum(encoded) < 1.3 * len(text)


def test_token_counts_of_odd_rows(odd_docs, odd_rows, no_docs):
    path = tokenizer_path("byte_bpe_50k.json")
    tokenizer = token_counts.load_tokenizer(path)
    got = token_counts.with_token_counts(odd_docs, path, chunk=5000).select("n_tokens").collect()
    assert [r[0] for r in got] == [len(tokenizer.encode(t.decode(), add_special_tokens=False)) for t in texts_of(odd_rows)]
    assert token_counts.with_token_counts(no_docs, path).count() == 0


# Mixing


def test_targets_are_filled_by_weight_up_to_the_caps(spark, odd_docs, odd_rows, no_docs):
    rows = mixing.mix(odd_docs).collect()
    sizes = defaultdict(int)
    for r in odd_rows:
        sizes[r[3]] += len((r[1] or "").encode().split())
    weights = {s: i % 3 + 1 for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    low, high = 0.0, 1e9
    for _ in range(200):
        level = (low + high) / 2
        filled = sum(min(3 * sizes[s], level * weights[s]) for s in sizes)
        low, high = (level, high) if filled < sum(sizes.values()) else (low, level)
    taken = defaultdict(int)
    for r in rows:
        assert r.target == pytest.approx(min(3 * sizes[r.source], high * weights[r.source]), rel=1e-6)
        assert r.taken <= 3 * r.size
        taken[r.source] += r.taken
    assert all(abs(taken[r.source] - r.target) <= 3 for r in rows)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix(odd_docs).collect()))
    assert mixing.mix(no_docs).count() == 0


# Toxicity


def test_pairs_of_terms_are_learnt_and_carry_over(spark):
    rng = random.Random(0)  # made-up words: toxic when "grup" and "zult" meet, harmless alone
    filler = [f"w{c}" for c in "abcdefghijklmnopqrstuvwxyz"]
    rows = []
    for i in range(1600):
        group, insult = rng.random() < 0.5, rng.random() < 0.5
        words = rng.sample(filler, 6) + ["grup"] * group + ["zult"] * insult
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(group and insult)))
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(data.select("doc_id", "text"), data.where("doc_id < 1200").select("doc_id", "toxic"))
    found = toxicity.score(data.where("doc_id >= 1200"), model).collect()
    assert np.mean([(r.toxicity >= 0.5) == r.toxic for r in found]) > 0.97


def test_toxicity_of_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 0), (2, 1), (2, 0), (None, 1), (3, None)], "doc_id long, toxic int")
    scored = toxicity.score(odd_docs, toxicity.train(odd_docs, labels))
    assert scored.where("toxicity between 0 and 1").count() == odd_docs.count()
    assert toxicity.score(no_docs, toxicity.train(no_docs, labels)).count() == 0


# Fingerprints


def test_next_rows_and_likeness(spark, odd_docs, no_docs):
    ids = [5, 1, 900, 70_000, 2, 10**12]
    frame = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string")
    after = {r.doc_id: r.next_text for r in fingerprints.with_next(frame, "doc_id", ["text"]).collect()}
    order = sorted(ids)
    assert after == {a: f"t{b}" for a, b in zip(order, order[1:] + order[:1], strict=True)}
    # One far outlier, and ids that cluster, leave no group with most rows.
    many = spark.range(20_000).selectExpr("IF(id = 7, 1000000000000, id * id) AS doc_id", "string(id) AS text")
    order = sorted(many.collect())
    found = {r.doc_id: r.next_text for r in fingerprints.with_next(many, "doc_id", ["text"]).collect()}
    assert found == {a.doc_id: b.text for a, b in zip(order, order[1:] + order[:1], strict=True)}
    starts, widths = fingerprints._ranges(many, "doc_id")
    groups = Counter((i := bisect.bisect_right(starts, r.doc_id) - 1, (r.doc_id - starts[i]) // widths[i]) for r in order)
    assert max(groups.values()) < 600
    assert fingerprints.with_next(odd_docs, "doc_id", ["text"]).count() == odd_docs.count()
    assert fingerprints.with_next(no_docs, "doc_id", ["text"]).count() == 0
    words = [f"w{i}" for i in range(300)]
    text = " ".join(words)
    edited = " ".join(["new" if i == 50 else w for i, w in enumerate(words)])
    moved = " ".join(words[i] for block in reversed(range(0, 300, 10)) for i in range(block, block + 10))
    pairs = [(text, text), (text, edited), (text, moved), (text, "other words here"), ("", ""), (text, ""), ("a a a a a a", "a a a")]
    signed = fingerprints.with_signature(fingerprints.with_signature(
        spark.createDataFrame(pairs, "a string, b string"), "a", "sa"), "b", "sb")
    same, near, order_lost, far, empty, one_empty, repeats = [
        r[0] for r in signed.select(fingerprints.likeness(F.col("sa"), F.col("sb"))).collect()]
    assert same == empty == 1 and far == one_empty == 0
    assert near > 0.9 > 0.85 > order_lost and repeats < 1


# Near duplicates


def test_components_equal_those_of_all_pairs(odd_docs, odd_rows, no_docs):
    rows = near_duplicates.near_duplicates(odd_docs).collect()
    sets = {}
    for row in odd_rows:
        words = (row[1] or "").encode().lower().split()
        if row[0] is not None:
            sets[row[0]] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    component = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                component[a] = component[b] = min(component[a], component[b])
    assert len(rows) == len(odd_rows)
    for r in rows:
        if r.doc_id is not None:
            assert (r.n_shingles, r.component_id) == (len(sets[r.doc_id]), component[r.doc_id])
    assert near_duplicates.near_duplicates(no_docs).count() == 0
    kept = near_duplicates.drop_near_duplicates(odd_docs)
    assert kept.where("doc_id in (65, 66, 68, 70)").count() == 0 and kept.where("doc_id = 8").count() == 1


def test_pages_of_one_template_are_not_paired(spark):
    # Made-up pages that share 17 of their 20 shingles, which is too little for a link.
    shared = " ".join(f"menu{i}" for i in range(21))
    pages = spark.range(4000).selectExpr("id AS doc_id", f"concat(id, 'a ', id, 'b ', id, 'c {shared}') AS text")
    texts = [r.text.encode() for r in pages.take(3)]
    keys, doc = near_duplicates.shingles(texts)
    assert np.bincount(doc).tolist() == [20] * 3 and len(set(keys.tolist())) == 17 + 9
    sets = stored(pages.select(F.col("doc_id").alias("id"), near_duplicates._shingle_sets("text").alias("shingles")).withColumn(
        "n", F.size("shingles").cast("long")), "test-sets")
    meets = near_duplicates._first_shingles(sets, 80).withColumn("component", F.col("id"))
    assert meets.count() >= 4000 and near_duplicates._apart(meets, 80).count() == 0
    assert near_duplicates.link_components(sets, 80).count() == 0


# Web archive


def test_archive_round_trip(spark):
    pages = [(3, "http://a/x y", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "http://b", None), (4, "http://c", ""), (5, "http://d", "z\r\n\r\nz")]
    path = new_run_dir(spark, "test-archive")
    web_archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    rows = {r.page_id: r for r in web_archive.read_archive(spark, path).collect()}
    owner = {3: 1, 4: 2}
    for page_id, _, html in pages:
        row, payload = rows[page_id], (html or "").encode()
        assert bytes(row.payload) == payload and row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (row.record_type, row.refers_to) == (("revisit", owner[page_id]) if page_id in owner else ("response", None))
        headers, _, block = bytes(row.record).partition(b"\r\n\r\n")
        length = int(headers.rpartition(b"Content-Length: ")[2])
        assert len(block) == length + 4
    assert spark.read.parquet(f"{path}/payloads").count() == 3


def test_archive_of_one_common_page_repeated_rows_and_no_pages(spark):
    path = new_run_dir(spark, "test-archive")
    pages = spark.range(3000).selectExpr("IF(id < 10, 5, id) AS page_id", "'http://a' AS url", "IF(id % 3 = 0, 'not found', string(id)) AS html")
    web_archive.write_archive(pages, path)
    rows = web_archive.read_archive(spark, path)
    assert same_counts(rows.selectExpr("page_id", "string(payload)"), pages.select("page_id", "html"))
    assert rows.where("record_type = 'revisit' and refers_to = 5").count() == 999 - 3
    web_archive.write_archive(pages.limit(0), f"{path}-empty")
    assert web_archive.read_archive(spark, f"{path}-empty").count() == 0


def same_counts(a, b):
    return Counter(map(tuple, a.collect())) == Counter(map(tuple, b.collect()))


def test_archived_pages_digest_whole_records(spark, data_root):
    folder, path = os.path.join(data_root, "sf0.001"), new_run_dir(spark, "test-archive")
    web_archive.write_archive(spark.read.parquet(f"{folder}/pages.parquet"), path)
    want = Counter((r.page_id, hashlib.sha256(r.record).hexdigest()) for r in web_archive.read_archive(spark, path).collect())
    assert Counter((r.page_id, r.record_sha256) for r in queries.archived_pages(spark, folder).collect()) == want
