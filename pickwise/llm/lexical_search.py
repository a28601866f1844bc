"""Ranked search the other way round: the documents stream through an index of the queries.

The queries are few and the documents are many, so no index of the documents is
built. An inverted index over the terms of the queries goes to every task, in
blocks of bounded size. Each document is reduced once to the counts of those
terms; from them come the document frequencies and then the scores. A task holds
one bounded heap per query, and the heaps of all tasks are merged at the end.

Scores are whole numbers. With ``N`` documents that hold a term, ``L`` terms in
all of them, ``n`` terms in one document, ``df`` documents that hold a term and
``tf`` occurrences of it in the document:

    weight = floor(1000 ln((2 N + 2) / (2 df + 1)))
    m      = 10 + (90 n N) div L
    score  = sum over the query's terms of weight * ((10^9 tf) div (1000 tf + 8 m))
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pickwise.llm.texts import id_and_text
from pickwise.session import cut_lineage, load_table

# Distinct pairs of query and term in one index, about 100 MB in a task.
INDEX_PAIRS = 1_000_000
# Groups in which the heaps of the tasks are merged before the last merge.
MERGE_GROUPS = 64

# ASCII letters and digits are parts of terms, and so is every byte of other characters.
TERM_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 0x20 for b in range(0x80)) + bytes(range(0x80, 0x100))

COUNTS_SCHEMA = "doc_id long, n long, terms array<int>, counts array<int>"
FOUND_SCHEMA = "item int, doc_id long, score long"


def terms_of(text: str) -> list[bytes]:
    """Runs of ASCII letters and digits and of other characters, A-Z in lower case, as UTF-8."""
    return text.encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()


def query_blocks(queries: DataFrame, most_pairs: int) -> Iterator[list[tuple[int, set[bytes]]]]:
    """Queries with their distinct terms, in blocks of about ``most_pairs`` terms."""
    block, pairs = [], 0
    for row in queries.toLocalIterator():
        terms = {t for text in row["texts"] for t in terms_of(text)}
        if block and pairs + len(terms) > most_pairs:
            yield block
            block, pairs = [], 0
        block.append((row["item_id"], terms))
        pairs += len(terms)
    if block:
        yield block


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document the number of its terms and the counts of those in ``vocabulary``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            lengths, terms, counts, ends = [], [], [], [0]
            for text in batch.column(1):
                words = terms_of(text.as_py())
                lengths.append(len(words))
                found = Counter(filter(known.__contains__, words))
                terms.extend(map(known.__getitem__, found))
                counts.extend(found.values())
                ends.append(len(terms))
            columns = [
                batch.column(0),
                pa.array(lengths, pa.int64()),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(terms, pa.int32())),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(counts, pa.int32())),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "terms", "counts"])

    return docs.mapInArrow(count, COUNTS_SCHEMA)


def document_frequencies(counted: DataFrame, n_terms: int) -> np.ndarray:
    """Number of documents that hold each term of the vocabulary."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=n_terms)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int64()), pa.array(total[held])], names=["term", "df"])

    sums = counted.select("terms").mapInArrow(tally, "term long, df long").groupBy("term").agg(F.sum("df").alias("df"))
    out = np.zeros(n_terms, np.int64)
    for row in sums.toLocalIterator():
        out[row["term"]] = row["df"]
    return out


def best_documents(counted: DataFrame, postings: list[np.ndarray], weights: np.ndarray, n_docs: int, n_words: int, k: int) -> DataFrame:
    """The ``k`` best documents of each query in every task: ``item, doc_id, score``."""
    n_items = 1 + max((int(p.max()) for p in postings if len(p)), default=-1)
    shared = counted.sparkSession.sparkContext.broadcast((postings, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        postings, weights = shared.value
        sizes = np.array([len(p) for p in postings], np.int64)
        heaps: list[list[tuple[int, int]]] = [[] for _ in range(n_items)]
        # A document must reach this score to enter the heap of a query.
        floor = np.ones(n_items, np.int64)
        for batch in batches:
            ends = batch.column(2).offsets.to_numpy()
            ends = ends - ends[0]
            all_terms = batch.column(2).flatten().to_numpy()
            tf = batch.column(3).flatten().to_numpy().astype(np.int64)
            # Python's whole numbers, as 90 n N may exceed 64 bits.
            m = np.array([10 + 90 * n * n_docs // n_words if n else 0 for n in batch.column(1).to_pylist()], np.int64)
            gains = weights[all_terms] * (1_000_000_000 * tf // (1000 * tf + 8 * np.repeat(m, np.diff(ends))))
            for doc_id, start, end in zip(batch.column(0).to_pylist(), ends, ends[1:]):
                if start == end:
                    continue
                terms = all_terms[start:end]
                scores = np.zeros(n_items, np.int64)
                np.add.at(scores, np.concatenate([postings[t] for t in terms]), np.repeat(gains[start:end], sizes[terms]))
                for item in np.flatnonzero(scores >= floor):
                    heap, entry = heaps[item], (int(scores[item]), -doc_id)
                    if len(heap) < k:
                        heapq.heappush(heap, entry)
                    else:
                        heapq.heappushpop(heap, entry)
                    if len(heap) == k:
                        floor[item] = max(heap[0][0], 1)
        found = [(item, -negative, score) for item, heap in enumerate(heaps) for score, negative in heap]
        items, ids, scores = zip(*found) if found else ((), (), ())
        columns = [pa.array(items, pa.int32()), pa.array(ids, pa.int64()), pa.array(scores, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["item", "doc_id", "score"])

    return counted.mapInArrow(search, FOUND_SCHEMA)


def search(docs: DataFrame, queries: DataFrame, k: int = 10, index_pairs: int = INDEX_PAIRS) -> DataFrame:
    """The ``k`` highest-scoring documents of every query: ``item_id, rank, doc_id, score``.

    ``docs`` holds ``doc_id`` and ``text``, ``queries`` holds ``item_id`` and
    ``text``; further columns are ignored. Texts are read whole, whatever their
    length. Null and empty texts have no terms: such documents count nowhere and
    such queries find nothing. Only scores above 0 are returned; equal scores go
    by ascending ``doc_id``. Rows that share an ``item_id`` are one query with
    all their terms; documents that share a ``doc_id`` are found once each. Rows
    without an id take no part. An empty table on either side gives no rows.
    """
    spark = docs.sparkSession
    docs = id_and_text(docs.where(F.col("doc_id").isNotNull())).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    given = queries.where(F.col("item_id").isNotNull() & F.col("text").isNotNull())
    given = given.groupBy("item_id").agg(F.collect_set("text").alias("texts"))
    id_type = queries.schema["item_id"].dataType.simpleString()
    results = []
    for block in query_blocks(given, index_pairs):
        vocabulary = {t: i for i, t in enumerate(sorted(set().union(*(terms for _, terms in block))))}
        if not vocabulary:
            continue
        counted = cut_lineage(count_terms(docs, vocabulary), "query-terms")
        n_docs, n_words = counted.where(F.col("n") > 0).agg(F.count(F.lit(1)), F.sum("n")).first()
        if not n_docs:
            continue
        frequencies = document_frequencies(counted, len(vocabulary)).tolist()
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in frequencies], np.int64)
        lists: list[list[int]] = [[] for _ in vocabulary]
        for item, (_, terms) in enumerate(block):
            for term in terms:
                lists[vocabulary[term]].append(item)
        found = best_documents(counted, [np.array(p, np.int64) for p in lists], weights, n_docs, n_words, k)
        # As many rows as the block has queries.
        ids = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(block)], f"item int, item_id {id_type}")
        results.append(found.withColumn("part", F.spark_partition_id() % MERGE_GROUPS).join(F.broadcast(ids), "item"))
    if not results:
        return spark.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    best = [F.desc("score"), F.col("doc_id")]
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("item_id", "part").orderBy(*best))).where(F.col("rank") <= k)
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*best))).where(F.col("rank") <= k)
    return found.select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find documents that quote it."""
    return search(load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "benchmark"))


BENCHMARK_MATCHES_SQL = """
WITH word AS (
    SELECT doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+')) AS term
    FROM documents
), item AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+')) AS term
    FROM benchmark
), doc AS (SELECT doc_id, count(*)::BIGINT AS n FROM word GROUP BY doc_id),
corpus AS (SELECT count(*)::BIGINT AS docs, sum(n)::BIGINT AS words FROM doc),
held AS (
    SELECT doc_id, term, count(*)::BIGINT AS tf FROM word WHERE term IN (SELECT term FROM item) GROUP BY doc_id, term
), weighted AS (
    SELECT term, floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM held, corpus GROUP BY term
), scored AS (
    SELECT i.item_id, h.doc_id,
           sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * docs) // words))))::BIGINT AS score
    FROM item i JOIN held h USING (term) JOIN weighted USING (term) JOIN doc ON doc.doc_id = h.doc_id, corpus
    GROUP BY i.item_id, h.doc_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scored WHERE score > 0
QUALIFY rank <= 10
"""
