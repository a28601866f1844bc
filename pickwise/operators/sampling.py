"""Repeatable splits, Bernoulli samples and value subtraction.

Sampling decisions hash the seed with the row key (see
:mod:`pickwise.functions.hashing`), so they are per-row column expressions:
no shuffle, and the same rows on any cluster or partitioning.

Subtraction removes *every* left row equal in label and non-zero cells to any
right row, so copies of a sampled training row leave the test set too, while
surviving duplicates stay. It is a left anti join on the full content; the
right side is deduplicated first (map-side), and adaptive execution splits a
skewed left key (for example the many empty rows of one class).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickwise.functions.cells import drop_zero_cells
from pickwise.functions.hashing import keep_by_hash

SEED = 11
TRAIN_FRACTION = 0.7


def split_name(seed: int = SEED, fraction: float = TRAIN_FRACTION, key: Column | None = None) -> Column:
    """``'train'`` or ``'test'`` for each row, from the seeded hash of its key."""
    key = F.col("row_id") if key is None else key
    return F.when(keep_by_hash(seed, key, fraction), F.lit("train")).otherwise(F.lit("test"))


def random_split(rows: DataFrame, fraction: float = TRAIN_FRACTION, seed: int = SEED, key: str = "row_id"):
    """``(train, test)``: disjoint, covering, decided per row by the keyed hash."""
    keep = keep_by_hash(seed, F.col(key), fraction)
    return rows.where(keep), rows.where(~keep)


def bernoulli_sample(rows: DataFrame, fraction: float = TRAIN_FRACTION, seed: int = SEED, key: str = "row_id"):
    """Rows kept independently with probability ``fraction``, without replacement."""
    return rows.where(keep_by_hash(seed, F.col(key), fraction))


def content_key(features: str = "features") -> Column:
    """The non-zero cells, which decide row equality together with the label."""
    return drop_zero_cells(features)


def subtract_rows(
    left: DataFrame, right: DataFrame, keys: Sequence[str] = ("dataset_id",)
) -> DataFrame:
    """Left rows equal (keys, label, non-zero cells) to no right row."""
    right_keys = (
        right.select(*keys, "label", content_key().alias("_content")).distinct()
    )
    return (
        left.withColumn("_content", content_key())
        .join(right_keys, [*keys, "label", "_content"], "left_anti")
        .drop("_content")
    )
