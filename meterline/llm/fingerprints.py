"""Document fingerprints that follow edit distance: order MinHash.

Every run of ``KMER`` words is numbered by its occurrence in the text, so repeats count.
A hash deals these k-mers to ``BINS`` bins. Each bin keeps its two smallest, in the order
they have in the text, and the hash of that pair is one element of the signature. Two
texts share an element only if they share both k-mers in the same order, so moved
passages lower the likeness as edits do. Built-in functions only: a text is handled as
sorted arrays of longs within its row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.texts import words

KMER = 3
BIN_BITS = 6
_PLACE_BITS = 28  # room for the position of a word in its text
_PLACE = (1 << _PLACE_BITS) - 1
#: Least width of a group of neighbouring ids, most quantiles of the ids, and most groups in each.
GROUP_IDS, QUANTILES, QUANTILE_GROUPS = 256, 256, 256


def _settled(frame: DataFrame, name: str, value: Column) -> DataFrame:
    """``frame`` with a column that is computed once a row. A plain projection would be
    pasted into the lambdas that read it and run again for each element."""
    return frame.withColumn(name, F.explode(F.array(value)))


def with_signature(frame: DataFrame, text_col: str, name: str) -> DataFrame:
    """``frame`` with the order-MinHash signature of a text column, an array of longs.

    A text with fewer than ``KMER`` words has shorter k-mers; one without words has an
    empty signature. Texts that differ only in white space have equal signatures."""
    high = F.lit(-(1 << _PLACE_BITS))
    out = _settled(frame, "_w", words(F.col(text_col)))
    kmer = lambda w, i: F.xxhash64(w, *[F.get("_w", i + j) for j in range(1, KMER)])
    out = _settled(out, "_w", F.sort_array(F.transform(
        "_w", lambda w, i: kmer(w, i).bitwiseAND(high).bitwiseOR(i.cast("long")))))
    # Equal k-mers are neighbours now; a k-mer's occurrence is its distance from the first of them.
    of = lambda i: F.shiftrightunsigned(F.get("_w", i), _PLACE_BITS)
    out = _settled(out, "_first", F.when(F.size("_w") == 0, F.array().cast("array<int>")).otherwise(F.filter(
        F.sequence(F.lit(0), F.size("_w") - 1), lambda i: (i == 0) | (of(i) != of(i - 1)))))
    element = lambda i, occurrence: F.xxhash64(of(i), occurrence).bitwiseAND(high).bitwiseOR(
        F.get("_w", i).bitwiseAND(F.lit(_PLACE)))
    after = lambda n: F.coalesce(F.get("_first", n + 1), F.size("_w"))
    repeats = F.filter(F.transform("_first", lambda i, n: F.when(after(n) > i + 1, F.struct(
        i.alias("first"), after(n).alias("after")))), lambda run: run.isNotNull())
    again = F.transform(repeats, lambda run: F.transform(
        F.sequence(run["first"] + 1, run["after"] - 1), lambda i: element(i, i - run["first"])))
    out = _settled(out, "_w", F.sort_array(F.concat(
        F.transform("_first", lambda i: element(i, F.lit(0))), F.flatten(again))))
    bin_of = lambda x: F.shiftrightunsigned(x, 64 - BIN_BITS)
    out = _settled(out, "_w", F.filter("_w", lambda x, i: (i < 2) | (bin_of(x) != bin_of(F.get("_w", i - 2)))))
    key, place = (lambda x: F.shiftrightunsigned(x, _PLACE_BITS)), (lambda x: x.bitwiseAND(F.lit(_PLACE)))

    def pair_at(x: Column, i: Column) -> Column:
        """The pair that starts at ``i``, or null in the middle of a bin."""
        other = F.get("_w", i + 1)
        pair = F.when(F.coalesce(bin_of(other) != bin_of(x), F.lit(True)), F.xxhash64(key(x))).when(
            place(x) < place(other), F.xxhash64(key(x), key(other))).otherwise(F.xxhash64(key(other), key(x)))
        first = (i == 0) | (bin_of(x) != bin_of(F.get("_w", i - 1)))
        return F.when(first, F.shiftleft(bin_of(x), 26).bitwiseOR(F.shiftrightunsigned(pair, 38)))

    return _settled(out, name, F.array_compact(F.transform("_w", pair_at))).drop("_w", "_first")


def likeness(a: Column, b: Column) -> Column:
    """0 to 1: the root of the share of equal elements, as each needs two equal k-mers.
    Two empty signatures are alike."""
    most = F.greatest(F.size(a), F.size(b))
    return F.when(most == 0, 1.0).otherwise(F.sqrt(F.size(F.array_intersect(a, b)) / most))


def as_text(signature: Column) -> Column:
    """The signature as hexadecimal text, eight digits an element."""
    return F.array_join(F.transform(signature, lambda x: F.lpad(F.hex(x), 8, "0")), "")


def _ranges(docs: DataFrame, id_col: str) -> tuple[list[int], list[int]]:
    """First id of each quantile of the ids, and the width of the groups in it."""
    shares = [i / QUANTILES for i in range(1, QUANTILES)]
    known = F.col(id_col).cast("long")
    n, low, high, cuts = docs.agg(F.count(known), F.min(known), F.max(known), F.percentile_approx(known, shares, 10_000)).first()
    if not n:
        return [0], [GROUP_IDS]
    step = -(-QUANTILES * GROUP_IDS // n)  # at least GROUP_IDS rows each
    starts = sorted({low, *cuts[step - 1::step]})
    return starts, [max(GROUP_IDS, -(-(end - start) // QUANTILE_GROUPS)) for start, end in zip(starts, [*starts[1:], high + 1], strict=True)]


def with_next(docs: DataFrame, id_col: str, columns: list[str],
              derive: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """``docs`` with ``next_<column>`` of the row that follows by ascending integer id, and
    of the first row after the last. Null ids come first; equal ids go by ``columns``.

    Ids are grouped by range: quantiles hold equally many rows, however unevenly the ids are
    spread, and each is cut into groups of equal width. A copy of each group's first row goes to the
    group before it, so the order is found group by group, without one task that sees all rows.
    ``derive`` may add costly columns, also to ``columns``; it runs once a row, after the groups are known."""
    starts, widths = _ranges(docs, id_col)
    known, item = F.col(id_col).cast("long"), lambda values, i: F.get(F.array(*map(F.lit, values)), i)
    quantile = F.size(F.filter(F.array(*map(F.lit, starts)), lambda start: start <= known)) - 1
    own = docs.withColumn("_quantile", quantile)
    at = F.floor((known - item(starts, F.col("_quantile"))) / item(widths, F.col("_quantile")))
    group = F.coalesce(F.col("_quantile") * QUANTILE_GROUPS + at, F.lit(0)).cast("long")
    own = own.withColumn("_group", group).drop("_quantile").withColumn("_guest", F.lit(0))
    first = F.min_by(F.struct(F.col(id_col).alias("_first")), F.coalesce(F.col(id_col), F.lit(starts[0] - 1)))
    everywhere = Window.orderBy("_group")  # at most QUANTILES * QUANTILE_GROUPS rows
    last = F.max("_group").over(everywhere.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    heads = own.groupBy("_group").agg(first.alias("_f")).select(
        F.col("_f._first").alias("_first"), F.coalesce(F.lag("_group").over(everywhere), last).alias("_group"))
    guests = docs.join(F.broadcast(heads), F.col(id_col).eqNullSafe(F.col("_first"))).drop("_first")
    both = derive(own.unionByName(guests.withColumn("_guest", F.lit(1))))
    order = Window.partitionBy("_group").orderBy("_guest", F.col(id_col).asc_nulls_first(), *columns)
    return both.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns}).where(
        "_guest = 0").drop("_group", "_guest")
