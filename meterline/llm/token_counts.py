"""Token counts of whole texts, however long, in bounded memory.

A text up to ``chunk`` bytes is encoded whole. A longer one is encoded in chunks that
overlap, with the byte offset at which each token ends. Each chunk has a wrong context at
its own edges; the two are spliced inside the overlap, at an end of a token that both have
and where the tokenizer cuts any text, whatever stands before and after. An overlap without
such a place is widened. If there is none in the whole chunk, as in an endless word, the
chunk is encoded again up to the next place in the text.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.byte_level import load_byte_level
from meterline.llm.texts import text_slices

CHUNK = 32_768
OVERLAP = 512
#: Between these two characters a byte-level tokenizer always cuts. An apostrophe may begin a
#: contraction, which is a token with letters.
_ALWAYS_CUT = regex.compile(r"(?<=[\p{L}\p{N}])(?=[^\p{L}\p{N}'])|(?<=[^\s\p{L}\p{N}'\x1c-\x1f])(?=[\s\p{L}\p{N}])"
                            r"|(?<=\p{L})(?=\p{N})|(?<=\p{N})(?=\p{L})")


@functools.cache
def load_tokenizer(path: str):
    """The tokenizer of a ``tokenizers`` JSON file, once per Python process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class TokenCounter:
    """Counts tokens as the ``tokenizers`` library does by default: the string of a special token
    in a text is that token."""

    def __init__(self, path: str, chunk: int = CHUNK, overlap: int = OVERLAP):
        self.encoding, names = load_byte_level(path)
        self.lengths = np.array([len(name) for name in names], np.int64)
        self.chunk, self.overlap = chunk, overlap

    def _encode(self, text: str) -> list[int]:
        return self.encoding.encode(text, allowed_special="all")

    def _ends(self, data: bytes, start: int, stop: int) -> np.ndarray:
        """Where the tokens of ``data[start:stop]`` end in ``data``."""
        return np.cumsum(self.lengths[self._encode(data[start:stop].decode())]) + start

    def count(self, text: str) -> int:
        if len(text) <= self.chunk // 4 or len(data := text.encode()) <= self.chunk:
            return len(self._encode(text))
        total, start, end = 0, 0, _character(data, self.chunk)
        left = self._ends(data, start, end)
        while end < len(data):
            wide, splice = self.overlap, None
            while splice is None and end - wide > start:
                begin = _character(data, end - wide)
                wide *= 2
                places = _places(data, begin, end)
                if len(places):
                    stop = _character(data, max(begin + self.chunk, end + self.overlap))
                    right = self._ends(data, begin, stop)
                    shared = np.intersect1d(np.intersect1d(places, left), right)
                    splice = int(shared[-1]) if len(shared) else None
            if splice is None:
                end = _character(data, _next_place(data, end) + self.overlap)
                left = self._ends(data, start, end)
            else:
                total += int(np.searchsorted(left, splice, side="right"))
                start, end, left = splice, stop, right[right > splice]
        return total + len(left)


def _character(data: bytes, at: int) -> int:
    """``at``, or the start of the character that it lies in; no more than the length."""
    at = min(at, len(data))
    while at < len(data) and data[at] & 0xC0 == 0x80:
        at -= 1
    return at


def _places(data: bytes, start: int, stop: int) -> np.ndarray:
    """Byte offsets between two characters of ``data[start:stop]`` where tokens always end."""
    text = data[start:stop].decode()
    sizes = np.array([0, *(len(c.encode()) for c in text)], np.int64) if not text.isascii() else np.minimum(np.arange(len(text) + 1), 1)
    offsets = np.cumsum(sizes) + start
    return offsets[[m.start() for m in _ALWAYS_CUT.finditer(text)]]


def _next_place(data: bytes, at: int, step: int = 1 << 16) -> int:
    """The first such offset after ``at``, or the length of ``data``."""
    while at < len(data):
        stop = _character(data, at + step)
        places = _places(data, at, stop)
        if len(places):
            return int(places[0])
        if stop == len(data):
            break
        at = _character(data, stop - 4)
    return len(data)


def with_token_counts(docs: DataFrame, tokenizer_path: str, text_col: str = "text",
                      chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``docs`` with ``n_tokens`` (long), replacing a column of that name. A null or empty text has
    no tokens. ``tokenizer_path`` names a byte-level ``tokenizers`` file, readable on every executor."""
    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(tokenizer_path, chunk, overlap)
        for texts in batches:
            yield pa.array([counter.count(t) for part in text_slices(texts) for t in part], pa.int64())

    return docs.withColumn("n_tokens", count(F.col(text_col)))
