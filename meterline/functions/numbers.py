"""Number parsing, rounding and formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional point (or a leading
# point), optional exponent, with white space allowed around it. NaN, infinities,
# hexadecimal and letter suffixes such as `1d` do not match.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"



def parse_number(text: Column) -> Column:
    """Parse ``text`` as a finite double; null when it is absent or not a plain number.

    One regular-expression test per value: the cast trims the surrounding white space
    itself, and the pattern rules out NaN, so only overflow (``1e999``) is left to check.
    """
    value = text.try_cast("double")
    return F.when(text.rlike(NUMBER_PATTERN) & (F.abs(value) < F.lit(float("inf"))), value)


def round_half_even_2(value: Column) -> Column:
    """Round a double to two decimals, half to even on its exact binary value.

    ``format_number`` with a pattern formats through ``java.text.DecimalFormat``, which
    rounds the exact binary value half-even: 2.675 -> 2.67, 0.125 -> 0.12, 0.025 -> 0.03.
    Adding 0.0 turns a rounded -0.0 into 0.0.
    """
    return decimal_text(value).try_cast("double") + F.lit(0.0)


def decimal_text(value: Column) -> Column:
    """At most two decimals, no trailing zeros or point (``33.33``, ``12.5``, ``100``)."""
    return F.call_function("format_number", value + F.lit(0.0), F.lit("0.##"))


def round_half_up(value: Column, digits: int) -> Column:
    """Round half away from zero on the shortest decimal form; never yields -0.0."""
    return F.round(value, digits) + F.lit(0.0)


def shortest_text(value: Column) -> Column:
    """Shortest decimal form of a double with at least one decimal (``40.75``, ``-74.0``)."""
    return (value + F.lit(0.0)).cast("string")
