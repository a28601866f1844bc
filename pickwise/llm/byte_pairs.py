"""Exact byte-pair encoding by dynamic programming over prefixes, and decoding.

The encoding of every prefix of a word ends in one certain token. An automaton
over the vocabulary lists the tokens that are suffixes of the prefix; the right
one is the token that is compatible with the last token of the prefix before it.
The stored last tokens then lead back from the end of the word to its start.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.llm.pretokens import FrequentWords, TextEncoder, read_tokenizer, small_batches
from pickwise.session import load_table

NEVER = 1 << 60
# Pieces of text in one of the two tables of a worker, and pairs of tokens: about 60 MB together.
CACHED_PIECES = 150_000
CACHED_PAIRS = 1 << 16
# Bytes of text that are encoded at a time.
BATCH_BYTES = 2 << 20


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary's file.

    Printable Latin-1 characters stand for themselves, the other bytes in turn
    for the characters from U+0100.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class BytePairs:
    """A vocabulary with its merges, able to encode words and to decode ids."""

    def __init__(self, tokenizer_json: str):
        model = json.loads(tokenizer_json)
        letters = byte_letters()
        vocabulary = model["model"]["vocab"]
        self.text = {i: bytes(letters[c] for c in token) for token, i in vocabulary.items()}
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["model"]["merges"]]
        self.rank = {(vocabulary[a], vocabulary[b]): r for r, (a, b) in enumerate(merges)}
        parts = {vocabulary[a + b]: (vocabulary[a], vocabulary[b], r) for r, (a, b) in reversed([*enumerate(merges)])}
        # Along the inner edge of a token: each piece and the rank of the merge that takes it up.
        self.right_edge = {i: self._edge(i, parts, 1) for i in self.text}
        self.left_edge = {i: self._edge(i, parts, 0) for i in self.text}
        self.compatible = functools.lru_cache(CACHED_PAIRS)(self._compatible)
        self.automaton = ahocorasick.Automaton()
        for i, text in self.text.items():
            # A token that its own text doesn't merge into never occurs.
            if i not in parts or self._compatible(parts[i][0], parts[i][1], parts[i][2]):
                self.automaton.add_word(text.decode("latin-1"), (i, len(text)))
        self.automaton.make_automaton()
        special = {t["id"]: t["content"].encode() for t in model["added_tokens"]}
        table = self.text | special
        self.decoded = [table.get(i, b"") for i in range(max(table) + 1)]

    @staticmethod
    def _edge(token: int, parts: dict[int, tuple[int, int, int]], side: int) -> list[tuple[int, int]]:
        edge = [(token, NEVER)]
        while edge[-1][0] in parts:
            part = parts[edge[-1][0]]
            edge.append((part[side], part[2]))
        return edge[::-1]

    def _compatible(self, left: int, right: int, until: int = NEVER) -> bool:
        """Whether no merge of rank below ``until`` joins the two tokens where they meet.

        Merges happen in the order of their ranks, equal ones from left to right.
        So the pieces that touch change at known ranks, and a merge across them
        happens if it comes before either piece is taken up on its own side.
        """
        a, b = iter(self.right_edge[left]), iter(self.left_edge[right])
        x, x_ends = next(a)
        y, y_ends = next(b)
        while True:
            across = self.rank.get((x, y), NEVER)
            if across < min(x_ends, until) and across <= min(y_ends, until):
                return False
            if x_ends == y_ends == NEVER:
                return True
            if x_ends <= y_ends:
                x, x_ends = next(a)
            else:
                y, y_ends = next(b)

    def encode_word(self, word: str) -> list[int]:
        data = word.encode("utf-8", "surrogatepass").decode("latin-1")
        last: list[tuple[int, int] | None] = [None] * (len(data) + 1)
        compatible = self.compatible
        for end, match in self.automaton.iter(data):
            if last[end + 1] is None:
                before = end + 1 - match[1]
                if not before or compatible(last[before][0], match[0]):
                    last[end + 1] = match
        ids, at = [], len(data)
        while at:
            token, width = last[at]
            ids.append(token)
            at -= width
        return ids[::-1]

    def decode(self, ids: bytes) -> str:
        table = self.decoded
        return b"".join([table[i] for i in np.frombuffer(ids, "<u4").tolist()]).decode("utf-8", "replace")


@functools.lru_cache(2)
def _loaded(tokenizer_json: str) -> tuple[TextEncoder, BytePairs]:
    pairs = BytePairs(tokenizer_json)
    pieces = FrequentWords(lambda word: np.array(pairs.encode_word(word), "<u4").tobytes(), CACHED_PIECES)
    return TextEncoder(tokenizer_json, pieces), pairs


def encode(docs: DataFrame, tokenizer_path: str | None = None, decode: bool = False) -> DataFrame:
    """``doc_id``, ``ids`` and, if asked for, ``decoded``, the text that the ids stand for.

    ``ids`` holds little-endian unsigned 32-bit integers. A null text counts as
    empty and has no ids. One row per row of ``docs``, whose other columns are
    ignored; null and repeated ids of documents are kept as they are. A word of
    any length takes time in proportion to it.
    """
    tokenizer_json = read_tokenizer(tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, pairs = _loaded(tokenizer_json)
        for batch in small_batches(batches, most=BATCH_BYTES):
            ids = encoder.encode_all(batch.column(1).to_pylist())
            columns = {"doc_id": batch.column(0), "ids": pa.array(ids, pa.binary())}
            if decode:
                columns["decoded"] = pa.array(map(pairs.decode, ids), pa.string())
            yield pa.RecordBatch.from_pydict(columns)
        # The worker lives on and may serve quite different work next.
        encoder.pieces.forget()
        pairs.compatible.cache_clear()

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, ids binary" + ", decoded string" * decode
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode all documents: number of tokens, digest of the ids and of the decoded text."""
    coded = encode(load_table(spark, tables_dir, "documents"), decode=True)
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
