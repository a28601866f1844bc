"""Removal of repeated strings against a plain version, on texts cut from a few shared passages."""

from __future__ import annotations

import random

import pytest

from pickwise.llm import repeated_strings


def plain_kept(texts: dict[int, str]) -> dict[int, bytes]:
    """What is left of each text, by a dictionary of all strings of 50 bytes."""
    first: dict[bytes, int] = {}
    kept = {}
    for i, text in sorted(texts.items()):
        data = text.encode()
        pieces = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = bytearray(len(data))
        for k, piece in enumerate(pieces):
            if first.setdefault(piece, i) < i:
                gone[k : k + 50] = b"1" * 50
        kept[i] = bytes(c for c, g in zip(data, gone) if not g)
    return kept


def check(spark, texts: dict[int, str]) -> None:
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    found = {r["doc_id"]: bytes(r["kept"]) for r in repeated_strings.remove_repeats(rows).collect()}
    assert found == plain_kept(texts)


@pytest.mark.parametrize("task_bytes", [5_000, repeated_strings.TASK_BYTES])
def test_cuts_of_shared_passages(spark, monkeypatch, task_bytes):
    """Cuts of all lengths, one text with most of the bytes, and texts of one letter."""
    monkeypatch.setattr(repeated_strings, "TASK_BYTES", task_bytes)
    rng = random.Random(5)
    passages = ["".join(rng.choices("abcdé ", k=300)) for _ in range(6)]

    def cuts(n: int) -> str:
        parts = []
        for _ in range(n):
            begin = rng.randrange(250)
            parts.append(rng.choice(passages)[begin : begin + rng.randrange(40, 140)] + "".join(rng.choices("xyz", k=9)))
        return "".join(parts)

    texts = {i: cuts(rng.randrange(4)) for i in range(120)}
    check(spark, texts | {500: cuts(900), 501: "a" * 49, 502: "a" * 50, 503: "a" * 400, 504: ""})


def test_passage_that_comes_twice_in_a_text(spark):
    """The earlier text has only a part of the passage: it goes from both places."""
    rng = random.Random(6)
    passage = "".join(rng.choices("abcdefgh ", k=200))
    check(spark, {1: passage[:75], 2: f"{passage} and {passage}", 3: passage[100:]})


def test_passage_that_most_texts_share(spark):
    passage = "Every text of this table ends in the same long line, whatever else it says, and keeps nothing of it."
    check(spark, {i: f"{i * 7919} {passage}" for i in range(3000)})


def test_no_rows(spark):
    assert repeated_strings.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
