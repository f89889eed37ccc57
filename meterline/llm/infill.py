"""Fill-in-middle transformation: the middle of a text moves to its end, behind marks.

A text is cut at two unit boundaries (lines or characters), drawn from a hash of its id.
The boundaries are found on the UTF-8 bytes, eight at a time: a batch of texts is viewed
as 64-bit words, the bytes that end a unit are marked with word arithmetic and counted per
word. A running sum of these counts leads to the word that holds the n-th end, and
clearing that word's lowest marks to the byte. Only positions come back from Python; the
texts are cut and put together by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.llm.texts import array_slices

#: Marks before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")

_EACH = np.uint64(0x0101010101010101)
_LOW = np.uint64(0x7F7F7F7F7F7F7F7F)
_ONE = np.uint64(1)


def line_ends(words: np.ndarray) -> np.ndarray:
    """The lowest bit of every byte that is a line feed."""
    other = words ^ (_EACH * np.uint64(0x0A))
    return (~(((other & _LOW) + _LOW) | other) >> np.uint64(7)) & _EACH


def character_ends(words: np.ndarray) -> np.ndarray:
    """The lowest bit of every byte that is the last of its character: the byte after it is
    none of the form 10xxxxxx. A byte after the last word counts as such."""
    starts = ((~words >> np.uint64(7)) | (words >> np.uint64(6))) & _EACH
    after = np.append(starts[1:], _EACH)
    return (starts >> np.uint64(8)) | (after << np.uint64(56))


class Ends:
    """Marked bytes, counted and found by number."""

    def __init__(self, marks: np.ndarray):
        self.marks = np.append(marks, np.uint64(0))
        self.before = np.append(0, np.cumsum(np.bitwise_count(marks), dtype=np.int64))

    def count_before(self, at: np.ndarray) -> np.ndarray:
        """Number of marked bytes before each byte position."""
        word, bits = at >> 3, ((at & 7) << 3).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.marks[word] & ((_ONE << bits) - _ONE))

    def find(self, number: np.ndarray) -> np.ndarray:
        """Byte position of the marked byte with each number, counted from 0."""
        word = np.searchsorted(self.before, number, side="right") - 1
        rest, marks = number - self.before[word], self.marks[word]
        for step in range(7):
            marks = np.where(rest > step, marks & (marks - _ONE), marks)
        return (word << 3) + (np.bitwise_count((marks & (~marks + _ONE)) - _ONE) >> 3)


_CUTS = T.StructType([T.StructField(name, T.LongType()) for name in
                      ("units", "prefix_bytes", "middle_bytes", "prefix_chars", "middle_chars")])


def cut_texts(texts: pa.Array, one: np.ndarray, two: np.ndarray, unit: str = "line") -> np.ndarray:
    """A row per text with the fields of ``_CUTS``. The prefix ends after the smaller of ``one``
    and ``two``, each modulo the number of units plus 1, and the middle after the larger."""
    texts = texts.fill_null("").cast(pa.large_binary())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    size = int(bounds[-1] - bounds[0])
    data = np.zeros(-(-size // 8) * 8, np.uint8)
    if size:
        data[:size] = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]
    start, stop = bounds[:-1] - bounds[0], bounds[1:] - bounds[0]
    words = data.view("<u8")
    chars = Ends(character_ends(words))
    ends = Ends(line_ends(words)) if unit == "line" else chars
    first = ends.count_before(start)
    marked = ends.count_before(stop) - first
    units = marked.copy()
    if unit == "line":  # the last line may lack its line feed
        filled = stop > start
        units[filled] += data[stop[filled] - 1] != 0x0A

    def position(unit_number: np.ndarray) -> np.ndarray:
        at = np.where(unit_number == 0, start, stop)
        inner = (unit_number > 0) & (unit_number < units)
        at[inner] = ends.find((first + unit_number - 1)[inner]) + 1
        return at

    one, two = one % (units + 1), two % (units + 1)
    prefix, middle = position(np.minimum(one, two)), position(np.maximum(one, two))
    before, cut, end = (chars.count_before(p) for p in (start, prefix, middle))
    return np.stack([units, prefix - start, middle - prefix, cut - before, end - cut], 1)


def _cuts(unit: str):
    @F.arrow_udf(_CUTS)
    def cuts(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, one, two in batches:
            draws = [c.to_numpy(zero_copy_only=False) for c in (one, two)]
            rows = [cut_texts(part, *(d[at:at + len(part)] for d in draws), unit) for at, part in array_slices(texts)]
            table = np.concatenate([np.zeros((0, len(_CUTS)), np.int64), *rows])
            yield pa.StructArray.from_arrays([pa.array(c) for c in table.T], _CUTS.names)

    return cuts


def _draw(id_col: str, salt: str, number: int) -> Column:
    """A 32-bit number from the hash of a row's id."""
    digest = F.sha2(F.concat(F.lit(f"{salt}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("long")


def move_middles(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", unit: str = "line", salt: str = "7",
                 percent: int = 100, suffix_first_percent: int = 50) -> DataFrame:
    """``docs`` with ``fim_text`` and how it was made: ``fim_form``, ``fim_units``,
    ``fim_prefix_chars`` and ``fim_middle_chars``, which replace columns of those names.

    ``percent`` hundredths of the texts change; of these, ``suffix_first_percent`` get the form
    ``spm`` (suffix, prefix, middle) and the others ``psm`` (prefix, suffix, middle). A text that
    is null or empty or contains a mark stays as it is, with the form ``plain`` and null
    character counts; a null text becomes an empty one. Rows are independent of each other:
    one that repeats an id is cut like the first if its text has as many units, and rows
    without an id share their draws.
    """
    if unit not in ("line", "character"):
        raise ValueError("unit must be 'line' or 'character'")
    text, (p, s, m) = F.coalesce(F.col(text_col), F.lit("")), (F.lit(mark.encode()) for mark in MARKS)
    moved = (text != "") & (_draw(id_col, salt, 2) % 100 < percent)
    for mark in MARKS:
        moved = moved & ~text.contains(mark)
    form = F.when(~moved, "plain").when(_draw(id_col, salt, 3) % 100 < suffix_first_percent, "spm").otherwise("psm")
    cut = docs.withColumns({"fim_form": form, "_cut": _cuts(unit)(F.col(text_col), _draw(id_col, salt, 0), _draw(id_col, salt, 1))})
    data, first, second = text.cast("binary"), F.col("_cut.prefix_bytes").cast("int"), F.col("_cut.middle_bytes").cast("int")
    prefix, middle = F.substring(data, F.lit(1), first), F.substring(data, first + 1, second)
    suffix = F.substring(data, first + second + 1, F.octet_length(data))
    changed = F.when(F.col("fim_form") == "psm", F.concat(p, prefix, s, suffix, m, middle)).when(
        F.col("fim_form") == "spm", F.concat(s, suffix, p, prefix, m, middle)).otherwise(data)
    known = F.col("fim_form") != "plain"
    return cut.withColumns({
        "fim_text": changed.cast("string"), "fim_units": F.col("_cut.units"),
        "fim_prefix_chars": F.when(known, F.col("_cut.prefix_chars")),
        "fim_middle_chars": F.when(known, F.col("_cut.middle_chars"))}).drop("_cut")


def restored_text(text: Column, form: Column) -> Column:
    """The text from before :func:`move_middles`, rebuilt from its result and form. A mark occurs in
    the result only where it was put."""
    parts = F.split(text, "|".join(MARKS))
    part = lambda *order: F.concat(*[F.get(parts, i) for i in order])
    return F.when(form == "psm", part(1, 3, 2)).when(form == "spm", part(2, 3, 1)).otherwise(text)
