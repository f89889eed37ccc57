"""Byte-level BPE tokenizers (GPT-2 style) from a ``tokenizers`` JSON file, run by tiktoken.

The ids are those of the ``tokenizers`` library, in a fifth of its time.
"""

from __future__ import annotations

import functools
import json

#: How these tokenizers cut a text before they join bytes.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others as the
    characters from 256 on, in order."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(c): b for c, b in [*zip(printable, printable, strict=True), *((256 + i, b) for i, b in enumerate(others))]}


@functools.cache
def load_byte_level(path: str):
    """The tokenizer as a ``tiktoken.Encoding`` and the bytes of each id, once per Python process."""
    import tiktoken
    with open(path, encoding="utf-8") as file:
        saved = json.load(file)
    special = {token["content"]: token["id"] for token in saved["added_tokens"]}
    to_byte = _byte_of_character()
    ranks = {bytes(to_byte[c] for c in token): i for token, i in saved["model"]["vocab"].items() if token not in special}
    names = {i: token for token, i in ranks.items()} | {i: token.encode() for token, i in special.items()}
    encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
    return encoding, [names.get(i, b"") for i in range(max(names) + 1)]
