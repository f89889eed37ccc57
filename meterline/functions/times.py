"""Strict timestamp parsing and zone-free epoch arithmetic on ``timestamp_ntz``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly `yyyy-MM-dd HH:mm:ss`, ASCII digits only.
TIMESTAMP_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z"

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def parse_timestamp(text: Column) -> Column:
    """``timestamp_ntz`` from exactly ``yyyy-MM-dd HH:mm:ss`` with a real date and time.

    30 February, hour 24 and second 60 are rejected (null), as are other layouts.
    """
    # Once the pattern matched, every part sits at a fixed offset: cut them with substring
    # rather than running the regular expression again per part.
    part = [F.substring(text, start, length).try_cast("int")
            for start, length in ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2))]
    year, month, day, hour, minute, second = part
    valid = text.rlike(TIMESTAMP_PATTERN) & (hour < 24) & (minute < 60) & (second < 60)
    return F.when(valid, F.try_make_timestamp_ntz(year, month, day, hour, minute, second))


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a ``timestamp_ntz``, independent of time zone."""
    # A difference of timestamps would pass through the session's time zone; date and clock don't.
    seconds = F.unix_date(F.to_date(ts)).cast("long") * 86_400 + F.hour(ts) * 3600 + F.minute(ts) * 60
    return seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("long")


def from_epoch_micros(micros: Column) -> Column:
    """Inverse of :func:`epoch_micros`."""
    return F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH))
