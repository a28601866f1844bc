"""Lexical search, clustering and fingerprints against plain Python versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from helpers import assert_same_rows, duck_result
from pickwise.llm import clustering, lexical_search, syncmers

ODD_TEXTS = [None, "", " ", "a", "A a", "ÜBER über", "x" * 70, "the " * 5000, "\x00-!", "日本語 text"]
DOCS = "doc_id long, text string, score long, item_id string, rank string, fingerprint string"


def made_up_texts(n: int) -> list[str | None]:
    rng = random.Random(3)
    words = [f"{w}{i}" for i in range(12) for w in ("stone", "river", "AND", "über")]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 120))) for _ in range(n)]
    return [*texts, *texts[:3], *ODD_TEXTS]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7, t, 1, "x", "y", "z") for i, t in enumerate(made_up_texts(60))]
    return spark.createDataFrame(rows, DOCS).repartition(5)


# -- lexical search -------------------------------------------------------------------


def terms(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def ranked(texts: dict[int, str | None], queries: dict, k: int) -> dict:
    counts = {i: Counter(terms(t)) for i, t in texts.items() if terms(t)}
    total = sum(c.total() for c in counts.values())
    df = Counter(t for c in counts.values() for t in c)
    out = {}
    for q, text in queries.items():
        scores = []
        for i, c in counts.items():
            m = 10 + 90 * c.total() * len(counts) // total
            gains = (
                math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in set(terms(text))
                if c[t]
            )
            scores.append((-sum(gains), i))
        out |= {(q, r + 1): (i, -s) for r, (s, i) in enumerate(sorted(scores)[:k]) if s < 0}
    return out


@pytest.mark.parametrize("index_pairs", [1_000_000, 8])
def test_search_finds_what_scoring_every_document_finds(docs, spark, index_pairs):
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    queries = {1: "stone1 river2 AND3", 2: "über4, ÜBER", 3: None, 4: "", 5: "absent", 6: "the x stone1 stone1", 7: "日本語"}
    items = spark.createDataFrame([(i, t, 5) for i, t in queries.items()], "item_id int, text string, doc_id int")
    found = lexical_search.search(docs, items.union(items), 4, index_pairs).collect()
    assert {(r["item_id"], r["rank"]): (r["doc_id"], r["score"]) for r in found} == ranked(texts, queries, 4)
    assert len(found) == len({(r["item_id"], r["rank"]) for r in found})


def test_search_without_documents_or_queries(docs, spark):
    none = spark.createDataFrame([], "item_id int, text string")
    one = spark.createDataFrame([(1, "stone1")], "item_id int, text string")
    assert lexical_search.search(docs, none).collect() == []
    assert lexical_search.search(docs.limit(0), one).collect() == []


def test_search_equals_its_reference_sql(spark, small_tables):
    got = lexical_search.benchmark_matches(spark, small_tables).toPandas()
    want = duck_result(small_tables, lexical_search.BENCHMARK_MATCHES_SQL, ["documents", "benchmark"])
    assert_same_rows(got, want, ["item_id", "rank"])


# -- clustering -----------------------------------------------------------------------


def test_clusters_equal_a_plain_computation(spark):
    rng = np.random.default_rng(4)
    vectors = {i * 3: rng.normal(size=6).round(2).tolist() for i in range(150)}
    vectors |= {1000 + i: vectors[0] for i in range(40)}
    odd = [(5000, None), (5001, [1.0] * 5), (5002, [None] + [1.0] * 5), (5003, [math.nan] * 6), (5004, [math.inf] * 6), (None, [1.0] * 6)]
    rows = spark.createDataFrame([(i, v, 1) for i, v in [*vectors.items(), *odd]], "vec_id long, embedding array<double>, cluster int")
    ids = sorted(vectors)
    x = np.floor(np.array([vectors[i] for i in ids]) * 256).astype(np.int64)
    drawn = sorted(range(len(ids)), key=lambda n: hashlib.sha256(f"2:{ids[n]}".encode()).hexdigest())[:9]
    centroids = x[drawn]
    for step in range(4):
        gaps = ((x[:, None] - centroids) ** 2).sum(2)
        nearest = gaps.argmin(1)
        if step < 3:
            centroids = np.array([x[nearest == c].sum(0) // max((nearest == c).sum(), 1) if (nearest == c).any() else centroids[c] for c in range(9)])
    found, ended = clustering.cluster(rows.repartition(4), k=9, rounds=3, width=6)
    got = {r["vec_id"]: (r["cluster"], r["distance"]) for r in found.collect()}
    assert got == {i: (c, d) for i, c, d in zip(ids, nearest.tolist(), gaps.min(1).tolist())}
    assert ended.tolist() == centroids.tolist()


def test_clusters_of_few_vectors(spark):
    rows = spark.createDataFrame([(1, [1e300, -1e300]), (1, [0.5, 0.5])], "vec_id long, embedding array<double>")
    assert sorted(r["distance"] for r in clustering.cluster(rows, k=5, width=2)[0].collect()) == [0, 0]
    assert clustering.cluster(rows.limit(0), width=2)[0].collect() == []


# -- fingerprints ---------------------------------------------------------------------


def plain_anchors(text: str | None, k: int, s: int) -> list[tuple[int, int]]:
    data = (text or "").encode()

    def digest(at: int, length: int) -> int:
        unsigned = xxhash.xxh64_intdigest(data[at : at + length], seed=42)
        return (unsigned - 2**64 if unsigned >= 2**63 else unsigned) >> 31

    if len(data) < 2 * k - s:
        return [(digest(i, s), i) for i in range(max(len(data) - s, 0) + 1)] if data else []
    out = []
    for i in range(len(data) - k + 1):
        inner = [digest(i + j, s) for j in range(k - s + 1)]
        if inner.index(min(inner)) in (0, k - s):
            out.append((digest(i, k), i))
    return out


@pytest.mark.parametrize("k,s", [(37, 6), (12, 4)])
def test_anchors_are_the_closed_syncmers(docs, k, s):
    for row in docs.select("text", syncmers.anchors(F.col("text"), k, s).alias("found")).collect():
        assert [(a >> 31, a & (2**31 - 1)) for a in row["found"]] == plain_anchors(row["text"], k, s)


def test_joined_texts_need_only_their_seam(docs):
    a, b = F.col("text"), F.concat(F.lit("ä new start "), F.reverse("text"))
    pairs = docs.where("text is not null").select(a.alias("a"), b.alias("b"), F.substring(a, 1, 60).alias("head"))
    syncmers_of = {c: syncmers.closed_syncmers(F.col(c).cast("binary")) for c in ("a", "b")}
    join = syncmers.joined(F.col("b").cast("binary"), syncmers_of["b"], F.col("head").cast("binary"), syncmers_of["a"])
    whole = F.concat("b", "head")
    rows = pairs.select(join.alias("got"), syncmers.closed_syncmers(whole.cast("binary")).alias("want")).collect()
    assert rows and all(r["got"] == r["want"] for r in rows)


def test_likeness_counts_anchors_at_about_the_same_place(spark):
    rng = random.Random(8)
    text = " ".join(f"w{rng.randint(0, 9999)}" for _ in range(400))
    other = " ".join(f"v{rng.randint(0, 9999)}" for _ in range(400))
    pairs = [(text, text), ("", ""), (None, ""), ("", text), (text, other), (text, "new start " + text), (text, text[: len(text) * 3 // 4] + other[:500])]
    pairs.append((text, other + text))
    frame = spark.createDataFrame(pairs, "a string, b string")
    near = [r[0] for r in frame.select(syncmers.likeness(syncmers.anchors(F.col("a")), syncmers.anchors(F.col("b")))).collect()]
    assert near[:5] == [1.0, 1.0, 1.0, 0.0, 0.0]
    assert near[5] > 0.95 and 0.6 < near[6] < 0.85 and near[7] == 0.0


def test_fingerprints_keep_rows_and_columns(docs):
    marked = syncmers.with_fingerprint(docs.union(docs))
    assert marked.columns == docs.columns
    rows = marked.collect()
    assert len(rows) == 2 * docs.count()
    by_text = {(r["text"] or "", r["fingerprint"]) for r in rows}
    assert len(by_text) == len({t for t, _ in by_text})
