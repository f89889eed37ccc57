"""Text expressions: trimming, whitespace splitting, word tokens, page cleaning, keywords."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, LF, VT, FF, CR. Other spaces such as U+00A0 do not split.
ASCII_SPACE_RUN = "[ \\t\\n\\x0B\\f\\r]+"

# Leading and trailing characters with code 32 or below (control characters and space).
_EDGE_CONTROL = "^[\\x00-\\x20]+|[\\x00-\\x20]+$"

# The marker that starts a page inside a corpus line.
PAGE_MARKER = "doc id="


def java_trim(text: Column) -> Column:
    """Remove leading and trailing characters with code 32 or below."""
    return F.regexp_replace(text, _EDGE_CONTROL, "")


def split_ascii_space(text: Column) -> Column:
    """Pieces of ``text`` between runs of ASCII white space."""
    return F.split(text, ASCII_SPACE_RUN)


def word_tokens(text: Column) -> Column:
    """Normalised tokens of a line, as an array.

    The line is trimmed and split on ASCII white space; each piece loses every character
    that is not an ASCII letter and is upper-cased; empty results are dropped. So
    ``time-again`` gives ``TIMEAGAIN``, ``café`` gives ``CAF`` and ``42`` vanishes.
    """
    # Deleting every character that is neither an ASCII letter nor ASCII white space from
    # the whole line, then splitting, gives the same tokens as trimming, splitting and
    # cleaning each piece (trimmed edge characters are non-letters too), with one regex
    # pass per line instead of one per token.
    letters = F.upper(F.regexp_replace(text, "[^A-Za-z \\t\\n\\x0B\\f\\r]+", ""))
    return F.filter(split_ascii_space(letters), lambda w: F.length(w) > 0)


def clean_page(piece: Column) -> Column:
    """Every character other than A-Z, a-z, 0-9 becomes one space; the result is trimmed."""
    return F.trim(F.regexp_replace(piece, "[^A-Za-z0-9]", " "))


def keyword_pattern(keywords: list[str]) -> str:
    """Java regex matching any keyword as a whole word, ignoring case.

    A match may not have a letter, digit or underscore (Unicode included) directly
    before or after it, so ``#Data`` and ``data||science`` match while ``database``,
    ``metadata`` and ``#dataviz`` do not.
    """
    if not keywords:
        raise ValueError("at least one keyword is required")
    quoted = "|".join("\\Q" + k.replace("\\E", "\\E\\\\E\\Q") + "\\E" for k in keywords)
    word = "[\\p{L}\\p{N}_]"
    return f"(?iu)(?<!{word})(?:{quoted})(?!{word})"


def mentions_keyword(text: Column, keywords: list[str]) -> Column:
    """True when ``text`` mentions one of ``keywords`` as a whole word."""
    return F.coalesce(text.rlike(keyword_pattern(keywords)), F.lit(False))


def hashtags(text: Column) -> Column:
    """The hashtags in ``text``, in lower case with their ``#``: letters, digits and
    underscores after a ``#`` that follows none of these."""
    word = r"[\p{L}\p{N}_]"
    return F.regexp_extract_all(F.lower(text), F.lit(f"(?<!{word})#{word}+"), F.lit(0))
