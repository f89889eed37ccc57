"""Language identification of mixed-language texts.

Every run of letters is scored under each language by its letter trigrams. The script of
a run narrows the languages it may belong to. A Viterbi pass over the runs of a text
charges a penalty for each switch of language, so single foreign-looking words don't
break up a passage, while a real change of language starts a new span.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.texts import LetterRuns, letter_runs, text_slices

BUCKET_BITS = 16
SWITCH_PENALTY = 12.0
UNKNOWN = "und"
#: A language is written in a script that holds at least this share of its letter runs.
MIN_SCRIPT_SHARE = 0.02

#: First code point of each range of letters and the script it starts; 0 is any other.
SCRIPT_RANGES = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"),
    (0x0590, "hebrew"), (0x0600, "arabic"), (0x0780, "other"), (0x0900, "devanagari"),
    (0x0980, "indic"), (0x0E00, "thai"), (0x0E80, "other"), (0x10A0, "georgian"),
    (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"),
    (0x2000, "other"), (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"),
    (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"),
    (0xFB00, "other"), (0x20000, "han"), (0x323B0, "other"),
]
SCRIPTS = sorted({name for _, name in SCRIPT_RANGES})


@functools.cache
def _script_table() -> np.ndarray:
    """Script number of every code point."""
    starts = np.array([start for start, _ in SCRIPT_RANGES])
    names = np.array([SCRIPTS.index(name) for _, name in SCRIPT_RANGES], np.uint8)
    return names[np.searchsorted(starts, np.arange(0x110000), side="right") - 1]


def _trigrams(runs: LetterRuns) -> np.ndarray:
    """Bucket of the letter trigram around each letter; run ends count as a blank."""
    p, at = runs.points, runs.at
    mixed = (p[at - 1] * np.uint32(0x9E3779B1)) ^ (p[at] * np.uint32(0x85EBCA77))
    mixed = (mixed ^ (mixed >> np.uint32(15))) + p[at + 1] * np.uint32(0xC2B2AE3D)
    return (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(32 - BUCKET_BITS)


def _run_scripts(runs: LetterRuns) -> np.ndarray:
    return _script_table()[runs.points[runs.at[runs.first]]]


@dataclass(frozen=True)
class LanguageModel:
    """``scores``: log-probability per language and trigram bucket; ``allowed``: whether a
    language is written in a script."""

    languages: tuple[str, ...]
    scores: np.ndarray
    allowed: np.ndarray


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram buckets, then scripts, counted per language over one partition."""
    size = (1 << BUCKET_BITS) + len(SCRIPTS)
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        table = pa.Table.from_batches([batch])
        for language in table["lang"].unique().to_pylist():
            texts = table.filter(pa.compute.equal(table["lang"], language))["text"].combine_chunks()
            total = counts.setdefault(language, np.zeros(size, np.int64))
            for part in text_slices(texts):
                runs = letter_runs(part)
                total[:1 << BUCKET_BITS] += np.bincount(_trigrams(runs), minlength=1 << BUCKET_BITS)
                total[1 << BUCKET_BITS:] += np.bincount(_run_scripts(runs), minlength=len(SCRIPTS))
    for language, total in counts.items():
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([language] * len(slots)), pa.array(slots), pa.array(total[slots])],
            ["lang", "slot", "n"])


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from all documents with a known language.

    The counts that reach the driver are bounded by the number of languages times the
    number of buckets, whatever the size of the corpus.
    """
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    known = known.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    sums = (known.mapInArrow(_count_batches, "lang string, slot long, n long")
            .groupBy("lang", "slot").agg(F.sum("n").alias("n"))).toArrow()
    languages = tuple(sorted(sums["lang"].unique().to_pylist()))
    counts = np.zeros((len(languages), (1 << BUCKET_BITS) + len(SCRIPTS)))
    row = {language: i for i, language in enumerate(languages)}
    counts[[row[x] for x in sums["lang"].to_pylist()], sums["slot"].to_numpy()] = sums["n"].to_numpy()
    grams, scripts = counts[:, :1 << BUCKET_BITS], counts[:, 1 << BUCKET_BITS:]
    scores = np.log((grams + 0.1) / (grams.sum(1, keepdims=True) + 0.1 * (1 << BUCKET_BITS)))
    allowed = scripts >= MIN_SCRIPT_SHARE * np.maximum(scripts.sum(1, keepdims=True), 1)
    return LanguageModel(languages, scores.astype(np.float32), allowed)


def best_path(scores: np.ndarray, doc: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The language of each run that maximises the scores of its text less ``penalty`` per
    switch. ``doc`` numbers the text of each run in ascending order. All texts advance
    together, one run at a time, the longest first, so each step is one numpy call over
    the texts that are still going."""
    starts = np.flatnonzero(np.diff(doc, prepend=-1))
    lengths = np.diff(starts, append=len(doc))
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    going = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
    came = np.empty(len(doc), np.int16)  # the language before a switch into this run
    stays = np.ones(scores.shape, bool)
    total = scores[starts].copy()
    for step in range(1, len(going)):
        live = total[:going[step]]
        at = starts[:going[step]] + step
        top = live.argmax(1)
        switched = live[np.arange(len(live)), top][:, None] - penalty
        came[at] = top
        stays[at] = live >= switched
        np.maximum(live, switched, out=live)
        live += scores[at]
    path = np.empty(len(doc), np.int16)
    state = total.argmax(1).astype(np.int16)
    for step in range(len(going) - 1, -1, -1):
        at = starts[:going[step]] + step
        now = state[:going[step]]
        path[at] = now
        if step:
            state[:going[step]] = np.where(stays[at, now], now, came[at])
    return path


def label_runs(model: LanguageModel, runs: LetterRuns) -> np.ndarray:
    """Language number of each run of letters."""
    grams, scores = _trigrams(runs), np.empty((len(runs.first), len(model.languages)), np.float32)
    for i, table in enumerate(model.scores):
        scores[:, i] = np.add.reduceat(table[grams], runs.first)
    candidates = model.allowed[:, _run_scripts(runs)].T
    scores[~candidates & candidates.any(1)[:, None]] -= 1e4
    return best_path(scores, runs.doc)


SPANS = "array<struct<lang:string,first_run:int,runs:int>>"


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_score`` and ``lang_spans``.

    A span is a stretch of letter runs in one language. The prediction is the language
    with most runs (the first in alphabetical order on a tie) and the score its share of
    all runs. A text without letters, a null text, or a model without languages gives
    ``und``, 0 and no spans. Columns of ``docs`` with these names are replaced.
    """
    names = np.array([*model.languages, UNKNOWN], dtype=object)
    kind = f"struct<lang_pred:string,lang_score:double,lang_spans:{SPANS}>"

    @F.arrow_udf(kind)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            best, share, spans = [], [], []
            for part in text_slices(texts):
                runs = letter_runs(part)
                if not len(runs.first) or not model.languages:
                    best += [UNKNOWN] * len(part)
                    share += [0.0] * len(part)
                    spans += [[]] * len(part)
                    continue
                path, n = label_runs(model, runs), len(model.languages)
                votes = np.bincount(runs.doc * n + path, minlength=len(part) * n).reshape(-1, n)
                top, all_runs = votes.argmax(1), votes.sum(1)
                best += names[np.where(all_runs > 0, top, n)].tolist()
                share += (votes.max(1) / np.maximum(all_runs, 1)).tolist()
                begins = np.flatnonzero((np.diff(runs.doc, prepend=-1) != 0) | (np.diff(path, prepend=-1) != 0))
                first_of_doc = np.searchsorted(runs.doc, np.arange(len(part)))
                own: list[list[dict]] = [[] for _ in part]
                for at, size in zip(begins.tolist(), np.diff(begins, append=len(path)).tolist(), strict=True):
                    d = runs.doc[at]
                    own[d].append({"lang": names[path[at]], "first_run": int(at - first_of_doc[d]), "runs": size})
                spans += own
            fields = [pa.field("lang", pa.string()), pa.field("first_run", pa.int32()), pa.field("runs", pa.int32())]
            yield pa.StructArray.from_arrays(
                [pa.array(best, pa.string()), pa.array(share, pa.float64()),
                 pa.array(spans, pa.list_(pa.struct(fields)))], ["lang_pred", "lang_score", "lang_spans"])

    # Marked so that a filter on the language doesn't run it a second time.
    found = docs.withColumn("_l", predict.asNondeterministic()(F.col(text_col)))
    return found.withColumns({c: F.col(f"_l.{c}") for c in ("lang_pred", "lang_score", "lang_spans")}).drop("_l")
