"""Split text as byte-level BPE vocabularies expect it, and encode word by word.

Words repeat, so each Python worker keeps the ids of those it has met, with the
punctuation around them.
"""

from __future__ import annotations

import functools
import gc
import json
import os
import re
import sys
import unicodedata
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Pieces of text in one of the two tables of a worker, which take about 150 MB together.
CACHED_PIECES = 450_000
SPACES = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer's JSON; ``path`` defaults to ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def _category(major: str) -> str:
    """Body of a character class for a major Unicode category."""
    ranges, start = [], None
    for c in range(sys.maxunicode + 2):
        inside = c <= sys.maxunicode and unicodedata.category(chr(c))[0] == major
        if inside and start is None:
            start = c
        elif not inside and start is not None:
            ranges.append(f"\\U{start:08x}-\\U{c - 1:08x}")
            start = None
    return "".join(ranges)


def _pattern(letters: str, numbers: str, spaces: str) -> re.Pattern:
    return re.compile(
        f"'(?:[stmd]|re|ve|ll)| ?[{letters}]+| ?[{numbers}]+| ?[^{spaces}{letters}{numbers}]+"
        f"|[{spaces}]+(?![^{spaces}])|[{spaces}]+"
    )


@functools.cache
def _ascii_words() -> re.Pattern:
    return _pattern("A-Za-z", "0-9", "\\t-\\r ")


@functools.cache
def _unicode_words() -> re.Pattern:
    return _pattern(_category("L"), _category("N"), SPACES)


@functools.cache
def _space_after_space() -> re.Pattern:
    return re.compile(f"[{SPACES}] ")


def split_words(text: str) -> list[str]:
    return (_ascii_words() if text.isascii() else _unicode_words()).findall(text)


def split_pieces(text: str) -> list[str]:
    """Pieces of one or more whole words, found much faster than the words themselves.

    A space that follows anything but white space always begins a word.
    """
    if "\0" in text or "  " in text or _space_after_space().search(text):
        return split_words(text)
    return text.replace(" ", "\0 ").split("\0")


class FrequentWords(dict):
    """Ids of pieces as little-endian unsigned 32-bit integers, worked out at first sight.

    A full table gives way to a new one that takes over what is met again.
    """

    def __init__(self, encode_word: Callable[[str], bytes], most: int = CACHED_PIECES):
        self.encode_word, self.most = encode_word, most
        self.before: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.before.get(piece)
        if ids is None:
            words = [piece] if piece.removeprefix(" ").isalpha() else split_words(piece)
            ids = b"".join(map(self.__getitem__ if len(words) > 1 else self.encode_word, words))
        if len(self) >= self.most:
            self.before = dict(self)
            self.clear()
        if len(piece) < 100:
            self[piece] = ids
        return ids

    def forget(self) -> None:
        self.clear()
        self.before.clear()


class TextEncoder:
    """Ids of whole texts. Strings of special tokens in a text become those tokens."""

    def __init__(self, tokenizer_json: str, pieces: FrequentWords):
        special = {t["content"]: t["id"] for t in json.loads(tokenizer_json)["added_tokens"]}
        self.special = {k: np.array([v], "<u4").tobytes() for k, v in special.items()}
        longest_first = sorted(special, key=len, reverse=True)
        self.cut = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if special else None
        self.pieces = pieces

    def encode_all(self, texts: Iterable[str | None]) -> list[bytes]:
        """Ids of many texts; a null text is an empty one."""
        # The tables grow large and hold no cycles, yet a search for cycles would go through them again and again.
        gc.disable()
        try:
            return [self(text or "") for text in texts]
        finally:
            gc.enable()

    def __call__(self, text: str) -> bytes:
        parts = self.cut.split(text) if any(s in text for s in self.special) else [text]
        lookup = self.pieces.__getitem__
        return b"".join(
            self.special[part] if i % 2 else b"".join(map(lookup, split_pieces(part))) for i, part in enumerate(parts)
        )


def small_batches(batches: Iterator[pa.RecordBatch], text_column: int = 1, most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``most`` bytes of text, or one row."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text_column)), 0)
        start = held = 0
        for i, size in enumerate(lengths.to_pylist()):
            if held and held + size > most:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        yield batch.slice(start)
