"""Raw trip lines: validation, quarantine and the two typed-parse policies.

The raw feed is headerless-per-record comma-separated text with no quoting; each file
starts with a header line. Fields are positional (the 17 columns of the typed trips).

Two parse policies exist because the batch fleet programs and the typed ingest disagree:

- ``zero_fill``: the fleet programs' reader. Trailing empty fields are dropped; numbers
  are parsed in a fixed order and the first failure zeroes that field and every later
  one (so a bad distance also zeroes the coordinates and reads as a GPS failure).
- ``null``: every field is cast on its own; a failure leaves only that field null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.functions.numbers import NUMBER_PATTERN, parse_number
from meterline.functions.text import java_trim
from meterline.functions.times import parse_timestamp
from meterline.sources.tables import TAXI_TRIPS_SCHEMA, TRIP_FIELD_NAMES

FIELD_COUNT = len(TRIP_FIELD_NAMES)
HEADER_FIRST_FIELD = "medallion"

# Numeric fields the zero-fill reader parses, in parse order (positions in the line).
ZERO_FILL_ORDER = [4, 5, 6, 7, 8, 9, 16]

_BLANK = r"^\s*$"


def all_fields(line: Column) -> Column:
    """Split at every comma, keeping trailing empty fields."""
    return F.split(line, ",", -1)


def fields_without_trailing_empties(line: Column) -> Column:
    """Split at every comma, then drop trailing empty fields."""
    stripped = F.regexp_replace(line, r",+\z", "")
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, ",", -1))


def is_blank(line: Column) -> Column:
    """Only white space (or nothing)."""
    return line.rlike(_BLANK)


def is_header(line: Column) -> Column:
    """The first field, trimmed, is the header name of the first column."""
    return fields_are_header(all_fields(line))


def fields_are_header(fields: Column) -> Column:
    """:func:`is_header` on a line already split at every comma."""
    return java_trim(F.get(fields, 0)) == F.lit(HEADER_FIRST_FIELD)


def field(fields: Column, i: int) -> Column:
    return F.get(fields, i)


def with_fields(lines: DataFrame, name: str = "f", fields: Column | None = None) -> DataFrame:
    """``lines`` plus the array column ``name`` of the line's fields, split once per line
    (at every comma, or by the ``fields`` expression when given).

    The array comes from a one-row ``inline`` generator rather than a projection. Catalyst
    pushes a filter through a projection by substituting the projected expression into
    it, and a filter gets no common-subexpression elimination, so a filter reading eight
    fields would split the line eight times. A filter above a generator reads the
    generated column instead; the generator stays inside whole-stage code generation.
    """
    split = all_fields(F.col("line")) if fields is None else fields
    return lines.select("*", F.inline(F.array(F.struct(split.alias(name)))))


def trip_line_field_counts(lines: DataFrame) -> DataFrame:
    """How many lines have each number of comma-separated fields, and how many are headers."""
    counted = lines.select(F.size(all_fields(F.col("line"))).cast("int").alias("n_fields"),
                           is_header(F.col("line")).alias("header"))
    return counted.groupBy("n_fields").agg(F.count(F.lit(1)).alias("n_lines"),
                                           F.count_if("header").alias("n_headers"))


def _data_lines(lines: DataFrame) -> DataFrame:
    line = F.col("line")
    return lines.filter(~is_blank(line) & ~F.coalesce(is_header(line), F.lit(False)))


def parse_zero_fill(lines: DataFrame) -> DataFrame:
    """Typed fields the way the batch fleet programs read them (see module docstring).

    Returns ``line_id, n_fields, medallion, hack_license, pickup_datetime`` and the seven
    numeric fields as doubles, zero-filled from the first parse failure on.
    """
    rows = with_fields(_data_lines(lines), "f",
                       fields_without_trailing_empties(F.col("line"))).select("line_id", "f")
    f = F.col("f")
    # Parse each number once; the zero-fill step then only refers to the parsed columns,
    # which keeps the generated code small.
    parsed = rows.select(
        "line_id",
        F.size(f).cast("int").alias("n_fields"),
        field(f, 0).alias("medallion"),
        field(f, 1).alias("hack_license"),
        parse_timestamp(field(f, 2)).alias("pickup_datetime"),
        *[parse_number(field(f, i)).alias(f"_v{i}") for i in ZERO_FILL_ORDER],
    )
    values = []
    ok_so_far = F.lit(True)
    for i in ZERO_FILL_ORDER:
        ok_so_far = ok_so_far & F.col(f"_v{i}").isNotNull()
        values.append(F.when(ok_so_far, F.col(f"_v{i}")).otherwise(F.lit(0.0))
                      .alias(TRIP_FIELD_NAMES[i]))
    return parsed.select("line_id", "n_fields", "medallion", "hack_license", "pickup_datetime",
                         *values)


def parse_amount(text: Column) -> Column:
    """A money amount: number syntax, at most two decimals, fits decimal(12,2)."""
    exact = F.regexp_replace(text, r"^\s+|\s+$", "").try_cast("decimal(38,28)")
    two = exact.try_cast("decimal(12,2)")
    # The cast rounds to 28 decimals, which is exact but for very long numbers; those are
    # looked for in the text.
    finer = F.when(text.rlike("[eE]"), text.rlike(r"\.\d{26}\d*[1-9]\d*[eE]") | ((exact == 0) & text.rlike("[1-9].*[eE]"))
                   ).otherwise(text.rlike(r"\.\d{2}\d*[1-9]"))
    return F.when(text.rlike(NUMBER_PATTERN) & (exact == two) & ~finer, two)


def parse_null_policy(lines: DataFrame) -> DataFrame:
    """The 17 typed trip columns, each field cast on its own; failures are null."""
    rows = _data_lines(lines).select("line_id", all_fields(F.col("line")).alias("f"))
    f = F.col("f")
    columns = [_null_policy_value(field(f, i), i).alias(spec.name)
               for i, spec in enumerate(TAXI_TRIPS_SCHEMA.fields)]
    return rows.select("line_id", F.size(f).cast("int").alias("n_fields"), *columns)


def load_lines(lines: DataFrame) -> DataFrame:
    """Every line with its ``source_file``, a ``status`` and the 17 typed columns, failures null.

    Blank and header lines are ``skipped``, others without exactly 17 fields ``rejected``."""
    f = F.col("f")
    skipped = is_blank(F.col("line")) | F.coalesce(fields_are_header(f), F.lit(False))
    status = F.when(skipped, "skipped").when(F.size(f) != FIELD_COUNT, "rejected").otherwise("loaded")
    columns = [_null_policy_value(field(f, i), i).alias(spec.name)
               for i, spec in enumerate(TAXI_TRIPS_SCHEMA.fields)]
    return with_fields(lines).select("source_file", status.alias("status"), *columns)


def file_totals(loaded: DataFrame) -> DataFrame:
    """Control totals per file of :func:`load_lines`: lines by status, and the span of pickups and
    the sum of amounts of those loaded."""
    of = lambda name: F.when(F.col("status") == "loaded", F.col(name))
    return loaded.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        *[F.count_if(F.col("status") == s).alias(f"n_{s}") for s in ("skipped", "rejected", "loaded")],
        F.min(of("pickup_datetime")).alias("first_pickup"), F.max(of("pickup_datetime")).alias("last_pickup"),
        F.coalesce(F.sum(of("total_amount")), F.lit(0)).cast("decimal(22,2)").alias("total_amount"))


def _null_policy_value(text: Column, position: int) -> Column:
    """Field ``position`` cast on its own to its typed column; null when it does not parse."""
    spec = TAXI_TRIPS_SCHEMA.fields[position]
    kind = spec.dataType.simpleString()
    if kind == "string":
        value = text
    elif kind == "timestamp_ntz":
        value = parse_timestamp(text)
    elif kind == "double":
        value = parse_number(text)
    else:
        value = parse_amount(text)
    return value.cast(spec.dataType)


def _dropoff_number(fields: Column, i: int) -> Column:
    return parse_number(field(fields, i))


def rejection_reason(line: Column, fields: Column | None = None) -> Column:
    """Why the geo jobs reject a line (first reason that applies), or null if accepted.

    ``fields`` is the line split at every comma, when already at hand.
    """
    f = all_fields(line) if fields is None else fields
    lon, lat = _dropoff_number(f, 8), _dropoff_number(f, 9)
    return (F.when(is_blank(line), F.lit("blank"))
            .when(fields_are_header(f), F.lit("header"))
            .when(F.size(f) != FIELD_COUNT, F.lit("field_count"))
            .when(lon.isNull() | lat.isNull(), F.lit("bad_dropoff"))
            .when((lon == 0.0) | (lat == 0.0), F.lit("zero_dropoff")))


def trip_line_quarantine(lines: DataFrame) -> DataFrame:
    """Rejected lines with the first applicable reason."""
    split = with_fields(lines)
    tagged = split.select("line_id", "source_file", "line_no",
                          rejection_reason(F.col("line"), F.col("f")).alias("reason"))
    return tagged.filter(F.col("reason").isNotNull())


def located_trip_lines(lines: DataFrame) -> DataFrame:
    """Lines the hotspot and surge jobs accept, with their drop-off time and position."""
    f = F.col("f")
    accepted = with_fields(lines).filter(rejection_reason(F.col("line"), f).isNull())
    return accepted.select(
        "line_id", field(f, 0).alias("medallion"), field(f, 1).alias("hack_license"),
        parse_timestamp(field(f, 3)).alias("dropoff_datetime"),
        _dropoff_number(f, 8).alias("dropoff_longitude"),
        _dropoff_number(f, 9).alias("dropoff_latitude"),
    )


def complete_trip_lines(lines: DataFrame) -> DataFrame:
    """Non-header lines with exactly 17 fields: ``line_id, medallion, hack_license`` as written."""
    f = F.col("f")
    kept = with_fields(lines).filter(~F.coalesce(fields_are_header(f), F.lit(False))
                                     & (F.size(f) == FIELD_COUNT))
    return kept.select("line_id", field(f, 0).alias("medallion"), field(f, 1).alias("hack_license"))


def parse_agreement(lines: DataFrame) -> DataFrame:
    """Per numeric field of the zero-fill order, how the two parse policies compare.

    Over the data lines (not blank, not a header), returns ``field, position, n_lines,
    n_differ, n_null, n_zeroed``: lines where the zero-fill value differs from the
    null-policy value (amounts compared as doubles), lines where the null policy leaves
    the field null, and lines where zero-fill reads 0 although the null policy reads a
    non-zero value, the cost of zeroing everything after the first failure.

    Both parses come from one split of each line: a trailing empty field parses to null
    under either split. One global aggregate, combined map-side, counts every field at
    once; its single row is then turned into one row per field.
    """
    rows = with_fields(_data_lines(lines))
    f = F.col("f")
    own = rows.select(*[parse_number(field(f, i)).alias(f"_z{i}") for i in ZERO_FILL_ORDER],
                      *[_null_policy_value(field(f, i), i).cast("double").alias(f"_n{i}")
                        for i in ZERO_FILL_ORDER])
    counts = [F.count(F.lit(1)).alias("n_lines")]
    ok_so_far = F.lit(True)
    for i in ZERO_FILL_ORDER:
        ok_so_far = ok_so_far & F.col(f"_z{i}").isNotNull()
        zero_fill = F.when(ok_so_far, F.col(f"_z{i}")).otherwise(F.lit(0.0))
        null_policy = F.col(f"_n{i}")
        counts += [
            F.count_if(~zero_fill.eqNullSafe(null_policy)).alias(f"differ{i}"),
            F.count_if(null_policy.isNull()).alias(f"null{i}"),
            F.count_if((zero_fill == 0.0) & (null_policy != 0.0)).alias(f"zeroed{i}"),
        ]
    totals = own.agg(*counts)
    per_field = F.array(*[
        F.struct(F.lit(TRIP_FIELD_NAMES[i]).alias("field"), F.lit(i).alias("position"),
                 F.col(f"differ{i}").alias("n_differ"), F.col(f"null{i}").alias("n_null"),
                 F.col(f"zeroed{i}").alias("n_zeroed"))
        for i in ZERO_FILL_ORDER])
    return totals.select("n_lines", F.inline(per_field)).select(
        "field", "position", "n_lines", "n_differ", "n_null", "n_zeroed")

