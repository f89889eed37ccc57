"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds one weight per term. The factorization machine also gives each term
a short vector, and each pair of terms in a text adds the product of their vectors, so
two harmless words can be toxic together. Terms are the distinct runs of letters of a
text and their first letters, which generalises to other endings of the same stem.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.texts import letter_runs, text_slices

TERM_BITS = 18
FACTORS = 4
STEM_LENGTHS = (4, 5)
#: Most labelled documents that training gathers on the driver (about 2 KB each).
MAX_TRAINING_ROWS = 20_000
EPOCHS = 12
_LONGEST = 64  # letters of a run that tell it apart; longer runs are hashed by these


def hashed_terms(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text number, term) pairs of the texts, ordered by text."""
    runs = letter_runs(texts)
    if not len(runs.first):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    powers = np.cumprod(np.full(_LONGEST, 0x9E3779B97F4A7C15, np.uint64))
    sizes = np.diff(runs.first, append=len(runs.at))
    place = np.arange(len(runs.at)) - np.repeat(runs.first, sizes)
    letters = runs.points[runs.at].astype(np.uint64) * powers[np.minimum(place, _LONGEST - 1)]
    hashes = [np.add.reduceat(letters, runs.first)]
    docs = [runs.doc]
    for length in STEM_LENGTHS:
        longer = sizes > length
        stems = np.add.reduceat(np.where(place < length, letters, np.uint64(0)), runs.first)
        hashes.append(stems[longer] + np.uint64(length))
        docs.append(runs.doc[longer])
    mixed = np.concatenate(hashes)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    pairs = np.unique((np.concatenate(docs).astype(np.uint64) << np.uint64(TERM_BITS))
                      | (mixed >> np.uint64(64 - TERM_BITS)))
    return (pairs >> np.uint64(TERM_BITS)).astype(np.int64), (pairs & np.uint64((1 << TERM_BITS) - 1)).astype(np.int64)


@dataclass
class FactorizationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, doc: np.ndarray, term: np.ndarray, n: int) -> np.ndarray:
        """Log-odds of each of ``n`` texts, given their (text, term) pairs."""
        linear = np.bincount(doc, self.weights[term], n)
        pairs = np.zeros(n)
        for column in self.factors.T:
            v = column[term]
            pairs += np.bincount(doc, v, n) ** 2 - np.bincount(doc, v * v, n)
        return self.bias + linear + 0.5 * pairs


def evidence(doc: np.ndarray, term: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """How far the labels of the texts with each term are from the average, squared, in
    units of chance. A term of a single text has next to none, whatever its label."""
    size, share = 1 << TERM_BITS, labels.mean()
    n, k = np.bincount(term, minlength=size), np.bincount(term, labels[doc], size)
    return (k - n * share) ** 2 / (n * share * (1 - share) + 1)


def fit(doc: np.ndarray, term: np.ndarray, labels: np.ndarray, seed: int = 7,
        epochs: int = EPOCHS, rate: float = 0.01, decay: float = 1e-4, batch: int = 256) -> FactorizationMachine:
    """Logistic loss, gradient steps over shuffled batches of texts.

    A term's step is scaled by its evidence. With equal steps the hundreds of rare terms
    of each toxic text would explain its label before the few telling ones could."""
    rng, size = np.random.default_rng(seed), 1 << TERM_BITS
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = FactorizationMachine(float(np.log(share / (1 - share))), np.zeros(size),
                                 rng.normal(0, 0.003, (size, FACTORS)))
    steps = rate * np.minimum(evidence(doc, term, labels) / 10, 3)
    starts = np.searchsorted(doc, np.arange(len(labels) + 1))
    for _ in range(epochs):
        for chosen in np.array_split(rng.permutation(len(labels)), max(1, len(labels) // batch)):
            sizes, n = starts[chosen + 1] - starts[chosen], len(chosen)
            at = np.repeat(starts[chosen] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            row, terms = np.repeat(np.arange(n), sizes), term[at]
            error = 1 / (1 + np.exp(-np.clip(model.margins(row, terms, n), -30, 30))) - labels[chosen]
            used, slot = np.unique(terms, return_inverse=True)
            pull = np.bincount(slot, error[row], len(used)) + decay * n * model.weights[used]
            pulls = []
            for v in model.factors[terms].T:
                pulls.append(np.bincount(slot, error[row] * (np.bincount(row, v, n)[row] - v), len(used)))
            model.weights[used] -= steps[used] * pull
            pulls = np.clip(np.stack(pulls, 1) + decay * n * model.factors[used], -5, 5)
            model.factors[used] -= steps[used, None] * pulls
    return model


def _term_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for part in text_slices(batch.column(0)):
            doc, term = hashed_terms(part)
            starts = np.searchsorted(doc, np.arange(len(part) + 1))
            lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(term, pa.int32()))
            yield pa.RecordBatch.from_arrays([lists, batch.column(1).slice(at, len(part))], ["terms", "label"])
            at += len(part)


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", max_rows: int = MAX_TRAINING_ROWS) -> FactorizationMachine:
    """Fit on the documents that ``labels`` marks 0 or 1.

    At most ``max_rows`` labelled ids are used, those with the smallest hash, so the
    driver holds a bounded sample. Null ids and labels are left out; an id labelled twice
    counts with its larger label. Without any labelled document the model scores 0.5.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1))
    known = known.groupBy(F.col(id_col).alias("_id")).agg(F.max(label_col).cast("double").alias("_label"))
    known = known.orderBy(F.xxhash64("_id"), "_id").limit(max_rows)
    texts = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    # At most max_rows small rows: safe to broadcast.
    sample = texts.join(F.broadcast(known), "_id").select("_text", "_label")
    rows = sample.mapInArrow(_term_batches, "terms array<int>, label double").toArrow()
    if not rows.num_rows:
        return FactorizationMachine(0.0, np.zeros(1 << TERM_BITS), np.zeros((1 << TERM_BITS, FACTORS)))
    terms = rows["terms"].combine_chunks()
    sizes = pa.compute.list_value_length(terms).to_numpy(zero_copy_only=False)
    return fit(np.repeat(np.arange(len(sizes)), sizes), terms.flatten().to_numpy().astype(np.int64),
               rows["label"].to_numpy())


def score(docs: DataFrame, model: FactorizationMachine, text_col: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` between 0 and 1, replacing a column of that name. A null
    or empty text has no terms and gets the base rate."""
    light = FactorizationMachine(model.bias, model.weights.astype(np.float32), model.factors.astype(np.float32))

    @F.arrow_udf("double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [light.margins(*hashed_terms(part), len(part)) for part in text_slices(texts)]
            margins = np.clip(np.concatenate([np.zeros(0), *parts]), -30, 30)
            yield pa.array(1 / (1 + np.exp(-margins)))

    return docs.withColumn("toxicity", predict(F.col(text_col)))
