"""Linear scores of sparse rows: the weights travel to the rows, so no cell is shuffled.

Weights are sent in slices of bounded size. A task looks up the cells of its rows
in the slice and adds up the products; a model larger than one slice takes one
pass over the rows per slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pickwise.session import cut_lineage

# Weights in one slice, about 100 MB in a task.
SLICE_WEIGHTS = 10_000_000


def _codes(dataset_ids: np.ndarray, feature_ids: np.ndarray) -> np.ndarray:
    """Data set and feature as one number."""
    return (dataset_ids.astype(np.int64) << 32) | feature_ids.astype(np.int64)


def weight_slices(weights: DataFrame, slice_weights: int = SLICE_WEIGHTS) -> Iterator[Broadcast]:
    """Broadcast slices of ``weights``: ``dataset_id, feature_id, weights``.

    ``weights`` is an array with one weight per score, of one length in all rows.
    """
    spark = weights.sparkSession
    weights = cut_lineage(weights.select("dataset_id", "feature_id", "weights"), "weights")
    n, width = weights.agg(F.count(F.lit(1)), F.max(F.size("weights"))).first()
    slices = max(-(-n * (width or 1) // slice_weights), 1)
    for s in range(slices):
        part = weights.where(F.pmod(F.xxhash64("dataset_id", "feature_id"), F.lit(slices)) == s).toArrow()
        codes = _codes(part.column(0).to_numpy(), part.column(1).to_numpy())
        matrix = part.column(2).combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(codes), width or 1)
        order = np.argsort(codes)
        yield spark.sparkContext.broadcast((codes[order], matrix[order]))


def _adder(shared: Broadcast, names: list[str], n_scores: int):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, matrix = shared.value
        for batch in batches:
            n = batch.num_rows
            cells = batch.column(names.index("features"))
            row = np.repeat(np.arange(n), np.diff(cells.offsets.to_numpy()))
            flat = cells.flatten()
            dataset_ids = batch.column(names.index("dataset_id")).to_numpy(zero_copy_only=False)
            wanted = _codes(dataset_ids[row], flat.field("feature_id").to_numpy(zero_copy_only=False))
            at = np.searchsorted(codes, wanted)
            known = np.flatnonzero(at < len(codes))
            known = known[codes[at[known]] == wanted[known]]
            value = flat.field("value").to_numpy(zero_copy_only=False)[known]
            scores = batch.column(len(names) - 1).flatten().to_numpy().reshape(n, n_scores).copy()
            for v in range(n_scores):
                scores[:, v] += np.bincount(row[known], weights=value * matrix[at[known], v], minlength=n)
            ends = pa.array(np.arange(n + 1) * n_scores, pa.int32())
            columns = [*batch.columns[:-1], pa.ListArray.from_arrays(ends, pa.array(scores.ravel()))]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return add


def add_scores(rows: DataFrame, slices: Iterator[Broadcast] | list[Broadcast], n_scores: int = 1) -> DataFrame:
    """``rows`` with ``scores``: per weight vector the sum of value times weight over the row's cells.

    ``rows`` holds ``dataset_id`` and ``features`` (neither null); features
    without a weight add 0, and a row without features has scores of 0.
    """
    rows = rows.withColumn("scores", F.array_repeat(F.lit(0.0), n_scores))
    schema = T.StructType(rows.schema.fields)
    for i, shared in enumerate(slices):
        # Stored between slices, so that a task holds one slice at a time.
        rows = (cut_lineage(rows, "scores") if i else rows).mapInArrow(_adder(shared, schema.names, n_scores), schema)
    return rows
