"""Column expressions shared by the operators.

All of them are compositions of Spark built-ins, so they run inside whole-stage code
generation with no Python on the executors.
"""

from meterline.functions.numbers import (
    decimal_text,
    parse_number,
    round_half_even_2,
    round_half_up,
    shortest_text,
)
from meterline.functions.text import (
    clean_page,
    java_trim,
    keyword_pattern,
    mentions_keyword,
    split_ascii_space,
    word_tokens,
)
from meterline.functions.times import epoch_micros, from_epoch_micros, parse_timestamp

__all__ = [
    "clean_page",
    "decimal_text",
    "epoch_micros",
    "from_epoch_micros",
    "java_trim",
    "keyword_pattern",
    "mentions_keyword",
    "parse_number",
    "parse_timestamp",
    "round_half_even_2",
    "round_half_up",
    "shortest_text",
    "split_ascii_space",
    "word_tokens",
]
