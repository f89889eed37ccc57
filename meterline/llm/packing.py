"""Packing of tokenized documents into training sequences of balanced cost.

The cost of a piece is linear in its tokens plus quadratic for attention within it.
Documents go, the longest first, to the cheapest sequence that still has room. A
document that fits nowhere whole is cut where the sequence with most room is full.
Each partition packs its own documents a group at a time: nothing is shuffled, and a
task holds one group of tokens whatever the size of its partition.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.texts import array_slices, as_bytes
from meterline.llm.token_counts import load_tokenizer

SEQUENCE_TOKENS = 4096
GROUP_TOKENS = 512 * SEQUENCE_TOKENS
#: Attention cost of a token pair, in units of the linear cost of a token.
PAIR_COST = 1 / 2048
MAX_CACHED_WORDS = 1_000_000
#: Bytes of text encoded at once. The more there are, the more often a word repeats among them.
ENCODED_BYTES = 16 << 20
#: The full stops or commas after a word's last ASCII letter or digit are tokens of their own, so
#: the word needs encoding only once with and without.
STOPPED_WORD = r"(?s)^(?P<stem>.*[0-9A-Za-z])(?P<stop>[.,]+)$"


def _id_bytes(ids: list[list[int]]) -> list[bytes]:
    """Each list of ids as little-endian unsigned 32-bit bytes."""
    ends = [0, *accumulate(4 * len(i) for i in ids)]
    data = np.fromiter(chain.from_iterable(ids), "<u4", ends[-1] // 4).tobytes()
    return [data[start:end] for start, end in pairwise(ends)]


class WordEncoder:
    """Encodes texts word by word and remembers the words.

    Right for tokenizers that never join characters across white space, ignore case and
    give words of ASCII letters to their model as they are, such as BPE with word ends. Ids are little-endian unsigned 32-bit bytes. Arrow splits the
    texts and puts the ids together, so Python looks up each distinct word of a call only once.
    """

    def __init__(self, tokenizer, limit: int = MAX_CACHED_WORDS):
        self.tokenizer, self.limit, self.known = tokenizer, limit, {}
        self.special = [t.content.lower() for t in tokenizer.get_added_tokens_decoder().values()]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        lowered = pc.ascii_lower(pa.array(texts, pa.large_string()))
        # Special strings are matched with their case, so their texts are encoded as they are.
        whole = np.zeros(len(texts), bool)
        for special in self.special:
            whole |= pc.match_substring(lowered, special).to_numpy(zero_copy_only=False)
        words = pc.ascii_split_whitespace(pc.if_else(pa.array(whole), "", lowered))
        coded = words.flatten().dictionary_encode()
        ids = self._word_ids(coded.dictionary).take(coded.indices)
        joined = pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), pa.scalar(b"", ids.type)).to_pylist()
        for i in np.flatnonzero(whole):
            joined[i] = self._whole(texts[i])
        return joined

    def _word_ids(self, words: pa.LargeStringArray) -> pa.LargeBinaryArray:
        """The ids of each of these distinct words."""
        stem, stop = pc.extract_regex(words, STOPPED_WORD).flatten()
        parts = pa.concat_arrays([pc.coalesce(stem, words), pc.fill_null(stop, "")]).dictionary_encode()
        names = parts.dictionary.cast(pa.large_binary()).to_pylist()
        if len(self.known) > self.limit:
            self.known = {}
        ids = [self.known.get(name) for name in names]
        new = [i for i, found in enumerate(ids) if found is None]
        for i, found in zip(new, self._encode_words([names[i] for i in new]), strict=True):
            ids[i] = self.known[names[i]] = found
        ids = pa.array(ids, pa.large_binary()).take(parts.indices)
        return pc.binary_join_element_wise(ids[:len(words)], ids[len(words):], pa.scalar(b"", ids.type))

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Plain words go straight to the tokenizer's model, which takes a third of the time."""
        tokenize = self.tokenizer.model.tokenize
        others = [w.decode() for w in words if not w.isalpha()]
        encoded = iter(self.tokenizer.encode_batch_fast(others, add_special_tokens=False))
        return _id_bytes([[t.id for t in tokenize(w.decode())] if w.isalpha() else next(encoded).ids for w in words])

    def _whole(self, text: bytes) -> bytes:
        return _id_bytes([self.tokenizer.encode(text.decode(), add_special_tokens=False).ids])[0]


_encoders: dict[str, WordEncoder] = {}


def capacities(tokens: int, size: int = SEQUENCE_TOKENS) -> list[int]:
    """Sequence lengths that hold ``tokens`` without padding: full ones, and for the rest
    powers of two, which are not padded."""
    rest = tokens % size
    return [size] * (tokens // size) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def assign(lengths: list[int], size: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, length, sequence, offset)`` that fill ``capacities``."""
    room = np.array(capacities(sum(lengths), size), np.int64)
    capacity, cost, pieces = room.copy(), np.zeros(len(room)), []
    for doc in sorted(range(len(lengths)), key=lambda d: (-lengths[d], d)):
        start, left = 0, lengths[doc]
        while left:
            fits = room >= left
            to = int(np.where(fits, cost, np.inf).argmin()) if left <= size and fits.any() else int(room.argmax())
            take = min(left, int(room[to]))
            pieces.append((doc, start, take, to, int(capacity[to] - room[to])))
            room[to] -= take
            cost[to] += take + PAIR_COST * take * take
            start, left = start + take, left - take
    return pieces


#: Columns of a piece after the document's id; ``ids`` only on request.
SCHEMA = {"start": "long", "length": "long", "ids_crc32": "long", "doc_tokens": "long", "sequence_id": "long",
          "offset": "long", "ids": "array<int>"}


def pack(docs: DataFrame, tokenizer_path: str, end_id: int, id_col: str = "doc_id",
         text_col: str = "text", sequence_tokens: int = SEQUENCE_TOKENS,
         group_tokens: int = GROUP_TOKENS, with_ids: bool = True) -> DataFrame:
    """One row per piece: the document's id and the columns of ``SCHEMA``. The ``ids`` of a
    sequence's pieces, in the order of ``offset``, are the sequence; ``ids_crc32`` is their CRC-32
    as little-endian 32-bit integers. Without ``with_ids`` the ids are left out.

    Each document's tokens end with ``end_id``; a null or empty text has only that. Every
    input row is a document of its own, repeated ids included. Of documents of equal length the
    first in its partition goes first, and of equally cheap sequences the first gets it.
    Sequences of a partition are numbered from its number times 2^33.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    fields = [name for name in SCHEMA if with_ids or name != "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_path not in _encoders:
            _encoders[tokenizer_path] = WordEncoder(load_tokenizer(tokenizer_path))
        encoder, end = _encoders[tokenizer_path], np.array([end_id], "<u4").tobytes()
        base = TaskContext.get().partitionId() << 33
        ids: list = []
        tokens: list[bytes] = []
        held = 0

        def flush() -> pa.RecordBatch:
            nonlocal base
            rows = assign([len(t) // 4 for t in tokens], sequence_tokens)
            parts = [tokens[d][4 * s:4 * (s + n)] for d, s, n, _, _ in rows]
            doc, start, length, sequence, offset = np.array(rows, np.int64).reshape(-1, 5).T
            total = np.array([len(t) // 4 for t in tokens], np.int64)[doc]
            checks = np.array([zlib.crc32(part) for part in parts], np.int64)
            columns = [pa.array(ids, id_kind).take(pa.array(doc)),
                       *map(pa.array, (start, length, checks, total, sequence + base, offset))]
            if with_ids:
                ends = pa.array(np.append(0, np.cumsum(length)), pa.int32())
                columns.append(pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(parts), "<i4"))))
            out = pa.RecordBatch.from_arrays(columns, [id_col, *fields])
            base += int(sequence.max()) + 1
            ids.clear()
            tokens.clear()
            return out

        for batch in batches:
            id_kind = batch.schema.field(0).type
            names = batch.column(0).to_pylist()
            for at, texts in array_slices(batch.column(1), ENCODED_BYTES):
                for name, encoded in zip(names[at:at + len(texts)], encoder.encode(as_bytes(texts)), strict=True):
                    ids.append(name)
                    tokens.append(encoded + end)
                    held += len(encoded) // 4 + 1
                    if held >= group_tokens:
                        yield flush()
                        held = 0
        if tokens:
            yield flush()

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(
        run, ", ".join([f"`{id_col}` {id_type}", *(f"{name} {SCHEMA[name]}" for name in fields)]))
