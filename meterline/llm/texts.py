"""Text helpers shared by the Arrow-batched operators.

A word is a run of bytes other than ASCII white space. ``bytes.split`` and
``bytes.lower`` follow exactly that definition and lower-case A-Z alone, so UTF-8 bytes
are used as they come from Arrow, without decoding. Letter runs are the alphabetic
words inside the text, found for many texts at once with numpy.
"""

from __future__ import annotations

import functools
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 4 << 20


def as_bytes(texts: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; a null text is empty."""
    return [t or b"" for t in texts.cast(pa.binary()).to_pylist()]


def array_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive slices of about ``limit`` bytes with the place of their first text, so numpy
    buffers stay small whatever the batch size. A text longer than that is a slice of its own."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    groups = np.cumsum(sizes, dtype=np.int64) // limit
    bounds = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(texts)]
    for start, end in zip(bounds, bounds[1:], strict=False):
        if end > start:
            yield start, texts.slice(start, end - start)


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[list[str]]:
    """The texts in order, in lists of about ``limit`` bytes."""
    for _, part in array_slices(texts, limit):
        yield [t or "" for t in part.to_pylist()]


def words(text: Column) -> Column:
    """The words of a text as an array, with built-in functions; null gives no words."""
    parts = F.split(F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\f\r", "     "), " ")
    return F.array_remove(parts, "")


def fold(name: str, modulus: int) -> Column:
    """Remainder of the CRC-32 of a column's decimal text: a stable split of rows."""
    return F.crc32(F.col(name).cast("string")) % modulus


@functools.cache
def _letter_table() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


@dataclass
class LetterRuns:
    """Runs of letters in a list of texts.

    ``points``: lower-case code points, 0 where there is no letter, with a 0 before and
    after each text; ``at``: positions of letters in it; ``first``: index into ``at`` of
    each run's first letter; ``doc``: the text each run belongs to.
    """

    points: np.ndarray
    at: np.ndarray
    first: np.ndarray
    doc: np.ndarray


def letter_runs(texts: list[str]) -> LetterRuns:
    lowered = [t.lower() for t in texts]
    joined = "\n" + "\n".join(lowered) + "\n"
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = _letter_table()[points]
    points = np.where(letters, points, np.uint32(0))
    at = np.flatnonzero(letters)
    first = np.flatnonzero(~letters[at - 1])
    ends = np.cumsum([len(t) + 1 for t in lowered])
    return LetterRuns(points, at, first, np.searchsorted(ends, at[first], side="left"))


@dataclass
class WordRuns:
    """Words of a list of texts: ``hashes`` (64 bits, A-Z lower-cased) and ``doc``, the text
    each belongs to. Unlike Python's own hash they are the same in every process."""

    hashes: np.ndarray
    doc: np.ndarray


def mix_bits(x: np.ndarray) -> np.ndarray:
    """Spread each unsigned 64-bit number over all its bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_runs(texts: list[bytes]) -> WordRuns:
    joined = np.frombuffer(b"\n".join(texts).lower() + b"\n", np.uint8)
    inside = (joined != 0x20) & ((joined < 0x09) | (joined > 0x0D))
    at = np.flatnonzero(inside)
    if not len(at):
        return WordRuns(np.zeros(0, np.uint64), np.zeros(0, np.int64))
    first = np.flatnonzero(np.diff(at, prepend=-2) != 1)
    sizes = np.diff(first, append=len(at))
    powers = np.cumprod(np.full(sizes.max(), 0x9E3779B97F4A7C15, np.uint64))
    place = np.arange(len(at)) - np.repeat(first, sizes)
    hashes = np.add.reduceat((joined[at].astype(np.uint64) + np.uint64(1)) * powers[place], first)
    ends = np.cumsum([len(t) + 1 for t in texts])
    return WordRuns(mix_bits(hashes), np.searchsorted(ends, at[first], side="right"))
