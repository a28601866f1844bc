"""Exact top-k search by inner product with block-at-a-time pruning.

Vectors lie in blocks of rows with neighbouring ids. A block is stored as one
row: a forward index (its ids and its matrix) and the least and greatest value of
every component. For a query these give an upper limit of any score in the
block. Blocks are scored in the order of that limit: first the most promising
ones, then only those whose limit still reaches the k-th best score found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pickwise.session import cut_lineage, load_table

BLOCK_ROWS = 4096
QUERY_ROWS = 1024
FIRST_BLOCKS = 2
EXACT_FLOAT = 2.0**53

BLOCK_SCHEMA = "block long, n int, width int, ids binary, matrix binary, least binary, greatest binary"


def quantise(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``vec_id, v``: every component as ``floor(scale * x)``; rows with null or non-finite values are left out."""
    x = F.col(vector_col)
    bad = F.exists(x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull() & x.isNotNull()).where(~bad)
    return rows.select(
        F.col(id_col).cast("long").alias("vec_id"),
        F.transform(x, lambda c: F.floor(c.cast("double") * scale).cast("long")).alias("v"),
    )


def pack(rows: DataFrame, per_block: int) -> DataFrame:
    """Blocks of ``per_block`` rows at most with neighbouring ids; one width of vector per block."""
    ordered = rows.repartitionByRange("vec_id").sortWithinPartitions("vec_id")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def emit(width: int, ids: np.ndarray, matrix: np.ndarray) -> pa.RecordBatch:
            # Neighbouring blocks start at different ids or, if ids repeat, differ in content only.
            low, high = (matrix.min(0), matrix.max(0)) if width else (matrix[:0], matrix[:0])
            return pa.RecordBatch.from_pydict(
                {
                    "block": pa.array([int(ids[0])], pa.int64()),
                    "n": pa.array([len(ids)], pa.int32()),
                    "width": pa.array([width], pa.int32()),
                    "ids": [ids.tobytes()],
                    "matrix": [np.ascontiguousarray(matrix).tobytes()],
                    "least": [low.tobytes()],
                    "greatest": [high.tobytes()],
                }
            )

        for batch in batches:
            lists = batch.column(1)
            ids, flat = batch.column(0).to_numpy(zero_copy_only=False), lists.flatten().to_numpy(zero_copy_only=False)
            widths = np.diff(lists.offsets.to_numpy())
            starts = np.cumsum(widths) - widths
            for width in np.unique(widths):
                at = np.flatnonzero(widths == width)
                part = flat[starts[at][:, None] + np.arange(width)]
                held = waiting.setdefault(int(width), [])
                held.append((ids[at], part))
                if sum(len(x) for x, _ in held) >= per_block:
                    all_ids, all_rows = np.concatenate([x for x, _ in held]), np.concatenate([m for _, m in held])
                    whole = len(all_ids) // per_block * per_block
                    for i in range(0, whole, per_block):
                        yield emit(int(width), all_ids[i : i + per_block], all_rows[i : i + per_block])
                    held[:] = [(all_ids[whole:], all_rows[whole:])] if whole < len(all_ids) else []
        for width, held in waiting.items():
            if held:
                yield emit(width, np.concatenate([x for x, _ in held]), np.concatenate([m for _, m in held]))

    packed = ordered.mapInArrow(blocks, BLOCK_SCHEMA)
    return packed.withColumn("block", F.struct("block", "width", F.xxhash64("ids", "matrix").alias("digest")))


def _matrix(data: bytes, n: int, width: int) -> np.ndarray:
    return np.frombuffer(data, np.int64).reshape(n, width)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` in whole numbers: by floats where they are exact."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if most < EXACT_FLOAT:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def limits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Upper limit of each query's scores in a block (``query_id, limit`` per query and block)."""
    for rows in batches:
        for r in rows.itertuples(index=False):
            q = _matrix(r.q_matrix, r.q_n, r.width).astype(np.float64)
            low, high = np.frombuffer(r.least, np.int64), np.frombuffer(r.greatest, np.int64)
            best = np.maximum(q, 0) @ high.astype(np.float64) + np.minimum(q, 0) @ low.astype(np.float64)
            # Room for rounding, so that a limit is never too small.
            best = best + 1 + np.abs(best) * 1e-12
            yield pd.DataFrame({"q_block": [r.q_block], "block": [r.block], "bounds": [best.tobytes()], "top": [best.max()]})


def best_in_block(k: int):
    """Scores of the queries of one block of queries in one block of rows, the ``k`` best of each.

    ``floor`` holds for each query a score that its k-th best reaches already.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for r in rows.itertuples(index=False):
                q_ids, ids = np.frombuffer(r.q_ids, np.int64), np.frombuffer(r.ids, np.int64)
                bounds = np.frombuffer(r.bounds, np.float64)
                open_ = np.flatnonzero(bounds >= np.frombuffer(r.floor, np.float64)) if r.floor else np.arange(len(q_ids))
                if not len(open_):
                    continue
                scores = _products(_matrix(r.q_matrix, r.q_n, r.width)[open_], _matrix(r.matrix, r.n, r.width))
                found = []
                for i, s in zip(open_, scores):
                    others = np.flatnonzero(ids != q_ids[i])
                    s = s[others]
                    if len(s) > k:
                        # All rows that tie with the k-th stay until ids decide.
                        keep = np.flatnonzero(s >= np.partition(s, len(s) - k)[len(s) - k])
                        others, s = others[keep], s[keep]
                    order = np.lexsort((ids[others], -s))[:k]
                    found.append((np.full(len(order), i), ids[others][order], s[order]))
                at, vec_id, score = (np.concatenate(x) for x in zip(*found))
                yield pd.DataFrame({"q_block": [r.q_block] * len(at), "at": at, "query_id": q_ids[at], "vec_id": vec_id, "score": score})

    return run


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 64) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest integer inner product for every row of ``queries``.

    Returns ``query_id, rank, vec_id, score``; ties go to the smaller ``vec_id``,
    and a query never finds rows with its own id. Fewer rows than ``k`` give
    fewer results. Vectors that are null or hold null or non-finite values take
    no part, nor do rows without an id; vectors of different lengths do not meet.
    Rows that repeat an id are found once each. Empty tables give an empty result.
    """
    row_blocks = cut_lineage(pack(quantise(vectors, id_col, vector_col, scale), BLOCK_ROWS), "search-rows")
    q = pack(quantise(queries, id_col, vector_col, scale), QUERY_ROWS)
    q_blocks = cut_lineage(
        q.select(F.col("block").alias("q_block"), F.col("n").alias("q_n"), "width", F.col("ids").alias("q_ids"), F.col("matrix").alias("q_matrix")),
        "search-queries",
    )
    block_type = row_blocks.schema["block"].dataType.simpleString()
    # Blocks of queries meet the outlines of blocks, thousands of rows at a time.
    outlines = row_blocks.select("block", "width", "least", "greatest")
    meets = q_blocks.join(outlines, "width").select("q_block", "q_n", "width", "q_matrix", "block", "least", "greatest")
    bounds = cut_lineage(
        meets.mapInPandas(limits, f"q_block {block_type}, block {block_type}, bounds binary, top double"), "search-bounds"
    )
    order = Window.partitionBy("q_block").orderBy(F.desc("top"), "block")
    ranked = bounds.withColumn("turn", F.row_number().over(order))
    found_type = f"q_block {block_type}, at int, query_id long, vec_id long, score long"

    def score(pairs: DataFrame) -> DataFrame:
        full = pairs.join(q_blocks, "q_block").join(row_blocks.drop("width"), "block")
        columns = ["q_block", "q_n", "width", "q_ids", "q_matrix", "n", "ids", "matrix", "bounds", "floor"]
        return full.select(*columns).mapInPandas(best_in_block(k), found_type)

    best = Window.partitionBy("q_block", "at").orderBy(F.desc("score"), "vec_id")
    first = score(ranked.where(F.col("turn") <= FIRST_BLOCKS).withColumn("floor", F.lit(None).cast("binary")))
    first = cut_lineage(first.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k), "search-first")

    def floors(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        floor = np.full(int(rows["q_n"].iloc[0]), -np.inf)
        full = rows[rows["rank"] == k]
        floor[full["at"].to_numpy()] = full["score"].to_numpy()
        return pd.DataFrame({"q_block": [rows["q_block"].iloc[0]], "floor": [floor.tobytes()]})

    # QUERY_ROWS times k rows in a group at most.
    known = first.join(q_blocks.select("q_block", "q_n"), "q_block").select("q_block", "q_n", "at", "rank", "score")
    known = known.groupBy("q_block").applyInPandas(floors, f"q_block {block_type}, floor binary")
    rest = score(ranked.where(F.col("turn") > FIRST_BLOCKS).join(known, "q_block", "left"))
    merged = first.drop("rank").unionByName(rest).withColumn("rank", F.row_number().over(best))
    return merged.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every embedding whose id is divisible by 20, among all others."""
    rows = load_table(spark, tables_dir, "embeddings")
    return top_k(rows, rows.where(F.col("vec_id") % 20 == 0), k=20)
