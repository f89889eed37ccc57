"""Log-probabilities of texts under a log-bilinear neural model.

Each word class has a vector as context and one as prediction. The score of a class after
another is the product of the two, plus a bias. Training contrasts the classes that
follow each other in the corpus with noise drawn by frequency, which needs no normaliser.
Afterwards one product of the two matrices gives the exactly normalised log-probability
of every class after every other, and a text is scored by looking them up.

The most frequent words are classes of their own. All others are grouped by their last
letters; within its group a word has its smoothed share of the group's tokens. So every
word has a probability, and all of them sum to 1.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.texts import as_bytes
from meterline.sources.sinks import stored

END = b""  # the token after the last word; no word is empty
WORD_CLASSES, ENDING_CLASSES = 640, 384
ENDING_BYTES = 3
#: Most words whose counts every task holds (about 40 MB). The counts of rarer words are joined.
HELD_WORDS = 1 << 18
VECTOR, STEPS, RATE, NOISE = 48, 150, 0.05, 4
_FLUSH_WORDS = 400_000


def _tokens(text: bytes) -> list[bytes]:
    return [*text.lower().split(), END]


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()

    def flush() -> pa.RecordBatch:
        out = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())],
                                         ["word", "n"])
        counts.clear()
        return out

    for batch in batches:
        for text in as_bytes(batch.column(0)):
            counts.update(_tokens(text))
            if len(counts) > _FLUSH_WORDS:
                yield flush()
    if counts:
        yield flush()


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (bytes, A-Z lower-cased) and ``n`` over a one-column table of texts; the
    empty word counts the texts."""
    return texts.mapInArrow(_count_batches, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _ending(word: Column) -> Column:
    return F.substring(word, -ENDING_BYTES, ENDING_BYTES)


@dataclass
class Vocabulary:
    """``tokens`` and ``types`` in the training texts, the ``held`` words with their counts,
    the classes of words and endings, and of each class the logarithm of its tokens, types
    and one unseen word together (0 for the class of a single word)."""

    tokens: int
    types: int
    held: dict[bytes, int]
    words: dict[bytes, int]
    endings: dict[bytes, int]
    log_mass: np.ndarray

    def class_of(self, word: bytes) -> int:
        known = self.words.get(word)
        return self.endings.get(word[-ENDING_BYTES:], len(self.words)) if known is None else known


def build_vocabulary(counts: DataFrame) -> Vocabulary:
    """The driver gets the ``HELD_WORDS`` most frequent words and a few hundred endings."""
    tokens, types = counts.agg(F.sum("n"), F.count("*")).first()
    top = counts.orderBy(F.desc("n"), "word").limit(HELD_WORDS).toArrow()
    held = dict(zip(map(bytes, top["word"].to_pylist()), top["n"].to_pylist(), strict=True))
    words = {w: i for i, w in enumerate([END, *[w for w in list(held)[:WORD_CLASSES] if w != END]][:WORD_CLASSES])}
    if END not in held:  # more distinct frequent words than texts
        held[END] = (counts.where(F.length("word") == 0).agg(F.sum("n")).first()[0]) or 0
    others = counts.groupBy(_ending(F.col("word")).alias("ending")).agg(F.sum("n").alias("n"), F.count("*").alias("v"))
    wide = len(words) + ENDING_CLASSES
    ends = others.orderBy(F.desc("n"), "ending").limit(wide).collect()
    mass = {bytes(r["ending"]): r["n"] + r["v"] for r in ends}
    for word in words:
        ending = word[-ENDING_BYTES:]
        if ending in mass:
            mass[ending] -= held[word] + 1
    chosen = sorted(mass, key=lambda e: (-mass[e], e))[:ENDING_CLASSES - 1]
    endings = {e: len(words) + 1 + i for i, e in enumerate(chosen)}  # the class before is for all other endings
    own = sum(held[w] + 1 for w in words)
    rest = (tokens or 0) + types - own - sum(mass[e] for e in chosen)
    masses = [0.0] * len(words) + [np.log10(max(rest, 0) + 1)] + [np.log10(mass[e] + 1) for e in chosen]
    return Vocabulary(tokens or 0, types, held, words, endings, np.array(masses))


def count_pairs(texts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """How often each class (column) follows each other (row); a text starts after an end.
    Over all texts, and never larger than the square of the number of classes."""
    size = len(vocabulary.log_mass)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {w: vocabulary.class_of(w) for w in vocabulary.held}
        total = np.zeros(size * size, np.int64)
        for batch in batches:
            for text in as_bytes(batch.column(0)):
                ids = [known[w] if w in known else vocabulary.class_of(w) for w in _tokens(text)]
                pairs = np.array([0, *ids])
                np.add.at(total, pairs[:-1] * size + pairs[1:], 1)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], ["cell", "n"])

    sums = texts.mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(size * size)
    pairs[sums["cell"].to_numpy()] = sums["n"].to_numpy()
    return pairs.reshape(size, size)


def fit(pairs: np.ndarray, seed: int = 5) -> np.ndarray:
    """Log10-probability of each class (column) after each other (row).

    Noise-contrastive estimation over all pairs at once: for each real pair ``NOISE``
    drawn by frequency, at their expected numbers, so no drawing adds variance. Adam steps."""
    rng, size = np.random.default_rng(seed), len(pairs)
    pairs = pairs / max(pairs.sum(), 1)
    noise = pairs.sum(0) + 1e-7
    noise /= noise.sum()
    prior = np.log(noise)
    contrast = NOISE * pairs.sum(1, keepdims=True) * noise
    parts = [rng.normal(0, 0.1, (size, VECTOR)), rng.normal(0, 0.1, (size, VECTOR)), np.zeros((1, size)), np.zeros((size, 1))]
    means, squares = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    for step in range(1, STEPS + 1):
        context, word, bias, scale = parts
        # The score less the noise's own log-probability is the log-odds of a real pair.
        real = 1 / (1 + NOISE * np.exp(-np.clip(context @ word.T + bias + scale, -30, 30)))
        error = contrast * real - pairs * (1 - real)
        slopes = [error @ word + 1e-7 * context, error.T @ context + 1e-7 * word, error.sum(0, keepdims=True), error.sum(1, keepdims=True)]
        for part, slope, mean, square in zip(parts, slopes, means, squares, strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope ** 2 - square)
            part -= RATE * (1 - step / (STEPS + 1)) * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-9)
    scores = parts[0] @ parts[1].T + parts[2] + prior
    scores -= scores.max(1, keepdims=True)
    return ((scores - np.log(np.exp(scores).sum(1, keepdims=True))) / np.log(10)).astype(np.float32)


def score(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` and ``score``.

    Both scores are log10-probabilities of the whole text with its end. ``base_score`` takes
    each token by its add-one share of the training tokens, ``score`` is the model's. A null
    or empty text is an end alone. Without training texts every word is unseen.

    Frequent words are scored where the text is. Each rarer one is sent to its count, with
    the rest of its text's sums sent along as one more row, and all are added up by text.
    """
    texts = training.select(F.col(text_col))
    counts = stored(count_words(texts), "word-counts")
    vocabulary = build_vocabulary(counts)
    table = fit(count_pairs(texts, vocabulary))
    id_type = docs.schema[id_col].dataType.simpleString()
    all_mass = float(np.log10(vocabulary.tokens + vocabulary.types + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = {w: i for i, w in enumerate(vocabulary.held)}
        classes = np.array([vocabulary.class_of(w) for w in places], np.int64)
        seen = np.array(list(vocabulary.held.values()), np.float64)
        share = np.log10(seen + 1)
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            names, bodies = batch.column(0), as_bytes(batch.column(1))
            for at in range(0, len(bodies), 512):
                rows, owner, words, figures = [], [], [], []
                for i, text in enumerate(bodies[at:at + 512], at):
                    tokens = _tokens(text)
                    place = np.array([places.get(w, -1) for w in tokens], np.int64)
                    rare = [tokens[j] for j in np.flatnonzero(place < 0)]
                    ids = classes[place]
                    ids[place < 0] = [vocabulary.class_of(w) for w in rare]
                    held = place[place >= 0]
                    base = share[held].sum()
                    own = share[held][classes[held] >= len(vocabulary.words)].sum()  # a single word is all of its class
                    model = table[np.append(0, ids[:-1]), ids].sum(dtype=np.float64) - vocabulary.log_mass[ids].sum()
                    rows += [row] * (1 + len(rare))
                    owner += [i] * (1 + len(rare))
                    # A word holds no blank, so this key meets no count; it spreads the rows.
                    words += [b" %d" % row, *rare]
                    figures.append((len(tokens), int((seen[held] > 0).sum()), base - len(tokens) * all_mass, own + model))
                    figures += [(0, 0, 0.0, 0.0)] * len(rare)
                    row += 1
                n_tokens, known, base_score, model_score = zip(*figures, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows, pa.int64()), names.take(pa.array(owner)), pa.array(words, pa.binary()),
                     pa.array(n_tokens, pa.int64()), pa.array(known, pa.int64()), pa.array(base_score), pa.array(model_score)],
                    ["row", id_col, "word", "n_tokens", "n_known", "base_score", "score"])

    parts = docs.select(F.col(id_col), F.col(text_col)).mapInArrow(
        run, f"row long, `{id_col}` {id_type}, word binary, n_tokens long, n_known long, base_score double, score double")
    joined = parts.join(counts, "word", "left")
    extra = F.log10(F.coalesce("n", F.lit(0)) + 1)
    sums = joined.groupBy("row", id_col).agg(
        F.sum("n_tokens").alias("n_tokens"), F.sum(F.col("n_known") + F.col("n").isNotNull().cast("long")).alias("n_known"),
        F.sum(F.col("base_score") + extra).alias("base_score"), F.sum(F.col("score") + extra).alias("score"))
    return sums.withColumn("train_tokens", F.lit(vocabulary.tokens).cast("long")).select(
        id_col, "n_tokens", "n_known", "train_tokens", "base_score", "score")
