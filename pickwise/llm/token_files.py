"""Token files: ids of whole documents, entropy coded and in the order of the documents.

A token folder holds three Parquet tables:

* ``table``: the count of every id in the whole corpus, from which all readers
  and writers derive the same static frequency table;
* ``blocks``: one independent block per document with its coder's checkpoints
  (``lanes``, ``states``, ``counts``), its ``words`` and the ``crc32`` of its ids.
  Blocks lie in shards of neighbouring ``doc_id``, sorted within each shard;
* ``shards``: the number of ids before each shard.
"""

from __future__ import annotations

import codecs
import functools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pickwise.llm import rans
from pickwise.llm.byte_pairs import byte_letters
from pickwise.llm.pretokens import FrequentWords, TextEncoder, read_tokenizer, small_batches
from pickwise.session import load_table, scratch_dir

SHARD_IDS = 8_000_000
END_ID = 0


@functools.lru_cache(2)
def _encoder(tokenizer_json: str) -> TextEncoder:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    # Words are cut already, so that the model alone is asked, in its letters for bytes.
    model = tokenizer.model
    letters = "".join(sorted(byte_letters(), key=byte_letters().get))
    coded = [i.to_bytes(4, "little") for i in range(tokenizer.get_vocab_size())]

    def encode(word: str) -> bytes:
        spelt, _ = codecs.charmap_decode(word.encode("utf-8", "surrogatepass"), "strict", letters)
        return b"".join([coded[t.id] for t in model.tokenize(spelt)])

    return TextEncoder(tokenizer_json, FrequentWords(encode))


def tokenise(docs: DataFrame, tokenizer_path: str | None = None, end_id: int = END_ID) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` (little-endian, 32 bits each), closed by ``end_id``.

    A null text is an empty one: its ids are ``end_id`` alone.
    """
    tokenizer_json = read_tokenizer(tokenizer_path)
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_json)
        for batch in small_batches(batches):
            ids = [x + end for x in encoder.encode_all(batch.column(1).to_pylist())]
            sizes = pa.array([len(x) // 4 for x in ids], pa.int64())
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0), "n_tokens": sizes, "ids": pa.array(ids, pa.binary())})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, n_tokens long, ids binary")


def _flat(column: pa.Array, kind: str) -> np.ndarray:
    """All values of a binary column as one array of numbers."""
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _pieces(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    ends = np.cumsum(sizes)
    data = values.tobytes()
    width = values.itemsize
    return pa.array([data[(e - s) * width : e * width] for e, s in zip(ends.tolist(), sizes.tolist())], pa.binary())


def count_ids(tokens: DataFrame) -> DataFrame:
    """``id, n`` over all documents. Each task sends one row per id of the vocabulary at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in small_batches(batches, 0):
            counts = np.bincount(_flat(batch.column(0), "<u4"), minlength=len(total))
            counts[: len(total)] += total
            total = counts
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"id": used.astype(np.int64), "n": total[used]})

    return tokens.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def _table(counts: DataFrame) -> rans.Table:
    """The frequency table. It has as many entries as the vocabulary, whatever the corpus."""
    rows = counts.toPandas()
    dense = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 1, np.int64)
    dense[rows["id"].to_numpy()] = rows["n"].to_numpy()
    return rans.Table.from_counts(dense)


def write(docs: DataFrame, path: str, tokenizer_path: str | None = None) -> None:
    """Write the token folder of ``docs`` to ``path``, which must not exist.

    Documents without ``doc_id`` come first. Rows that repeat a ``doc_id`` get a
    block each and follow each other. An empty table gives an empty folder of
    tables. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    spark = docs.sparkSession
    stored = scratch_dir(spark, "tokens")
    tokenise(docs, tokenizer_path).write.option("compression", "zstd").parquet(stored)
    tokens = spark.read.parquet(stored)
    count_ids(tokens).coalesce(1).write.parquet(f"{path}/table")
    table = _table(spark.read.parquet(f"{path}/table"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 2):
            ids, sizes = _flat(batch.column(2), "<u4"), batch.column(1).to_numpy()
            lanes, states, counts, words = rans.encode(ids, sizes, table)
            starts = np.cumsum(lanes) - lanes
            per_block = np.add.reduceat(np.append(counts, 0), starts).astype(np.int64) if len(lanes) else lanes
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column(0),
                    "n_tokens": batch.column(1),
                    "crc32": pa.array([zlib.crc32(x) for x in batch.column(2).to_pylist()], pa.int64()),
                    "states": _pieces(states, lanes),
                    "counts": _pieces(counts.astype("<u2"), lanes),
                    "words": _pieces(words, per_block),
                }
            )

    total = tokens.agg(F.sum("n_tokens")).first()[0] or 0
    shards = total // SHARD_IDS + 1
    # As many borders as shards, a small list.
    borders = tokens.agg(F.percentile_approx("doc_id", [i / shards for i in range(1, shards)] or [1.0], 10_000)).first()[0]
    borders = sorted(set(borders or [])) if shards > 1 else []
    shard = F.size(F.filter(F.array(*map(F.lit, borders)), lambda b: b < F.col("doc_id"))) if borders else F.lit(0)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_tokens long, crc32 long, states binary, counts binary, words binary"
    blocks = tokens.mapInArrow(run, schema).withColumn("shard", F.coalesce(shard, F.lit(0)))
    blocks = blocks.repartition(shards, "shard").sortWithinPartitions("shard", F.col("doc_id").asc_nulls_first(), "crc32")
    blocks.write.parquet(f"{path}/blocks")
    sizes = spark.read.parquet(f"{path}/blocks").groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    sizes.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")).write.parquet(f"{path}/shards")


def read(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids, crc32`` of every document in a token folder.

    ``start`` counts the ids of all documents before this one. Blocks whose ids
    don't have the stored checksum stop the read.
    """
    table = _table(spark.read.parquet(f"{path}/table"))
    blocks = spark.read.parquet(f"{path}/blocks")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 6):
            sizes = batch.column(2).to_numpy()
            ids = rans.decode(
                sizes, _flat(batch.column(4), "<u8"), _flat(batch.column(5), "<u2"), _flat(batch.column(6), "<u4"), table
            )
            pieces = _pieces(ids.astype("<u4", copy=False), sizes)
            found = [zlib.crc32(x) for x in pieces.to_pylist()]
            if found != batch.column(3).to_pylist():
                raise ValueError(f"token blocks with a wrong checksum in {path}")
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column(0), "shard": batch.column(1), "n_tokens": batch.column(2), "ids": pieces, "crc32": batch.column(3)}
            )

    id_type = blocks.schema["doc_id"].dataType.simpleString()
    columns = ["doc_id", "shard", "n_tokens", "crc32", "states", "counts", "words"]
    return blocks.select(columns).mapInArrow(run, f"doc_id {id_type}, shard int, n_tokens long, ids binary, crc32 long")


def with_starts(tokens: DataFrame, spark: SparkSession, path: str) -> DataFrame:
    """Add ``start``, the number of ids of all documents before each."""
    before = (
        Window.partitionBy("shard")
        .orderBy(F.col("doc_id").asc_nulls_first(), "crc32")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # One row per shard of SHARD_IDS ids: 40,000 rows for a corpus of 100 TB.
    shards = F.broadcast(spark.read.parquet(f"{path}/shards"))
    within = F.coalesce(F.sum("n_tokens").over(before), F.lit(0))
    return tokens.withColumn("within", within).join(shards, "shard").withColumn("start", F.col("before") + F.col("within"))


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and list each document's place and checksum."""
    path = scratch_dir(spark, "token-files")
    write(load_table(spark, tables_dir, "documents"), path)
    tokens = read(spark, path).drop("ids")
    return with_starts(tokens, spark, path).select("doc_id", "start", "n_tokens", F.col("crc32").alias("ids_crc32"))
