"""Repeated content in labelled rows: features that copy another one, and equal rows with different labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pickwise.operators.stats import broadcast_if_small
from pickwise.session import cut_lineage

# Rows of one content from which on they are told their counts by broadcast, not by a shuffle.
HOT_ROWS = 10_000


def duplicate_features(rows: DataFrame, keys: Sequence[str] = ("dataset_id",)) -> DataFrame:
    """Features that equal a feature with a lower id in every row: ``keys, feature_id, copy_of, n_nonzero``.

    ``rows`` holds ``keys``, ``row_id`` (unique) and ``features`` without zero
    cells. Each column is first reduced to a fingerprint, 128 bits that do not
    depend on the order of rows; only columns with equal fingerprints are then
    compared cell by cell. ``copy_of`` is the lowest id with the same values.
    """
    keys = list(keys)
    cells = rows.select(*keys, "row_id", F.inline("features"))
    prints = cells.groupBy(*keys, "feature_id").agg(
        F.count(F.lit(1)).alias("n_nonzero"),
        F.bit_xor(F.xxhash64("row_id", "value")).alias("_a"),
        F.bit_xor(F.xxhash64("value", "row_id", F.lit(1))).alias("_b"),
    )
    alike = Window.partitionBy(*keys, "n_nonzero", "_a", "_b")
    rest = cut_lineage(
        prints.withColumn("_size", F.count(F.lit(1)).over(alike)).where(F.col("_size") > 1).drop("_size"), "column-prints"
    )
    found = None
    # One round, unless different columns share a fingerprint.
    while not rest.isEmpty():
        led = rest.withColumn("copy_of", F.min("feature_id").over(alike))
        held = cells.join(broadcast_if_small(led.select(*keys, "feature_id", "copy_of")), [*keys, "feature_id"])
        leads = held.where(F.col("feature_id") == F.col("copy_of")).select(*keys, "row_id", "copy_of", F.col("value").alias("_lead"))
        others = held.where(F.col("feature_id") != F.col("copy_of"))
        equal = (
            others.join(leads, [*keys, "row_id", "copy_of"])
            .where(F.col("value") == F.col("_lead"))
            .groupBy(*keys, "feature_id", "copy_of")
            .agg(F.count(F.lit(1)).alias("_equal"))
        )
        judged = cut_lineage(
            led.where(F.col("feature_id") != F.col("copy_of"))
            .join(equal, [*keys, "feature_id", "copy_of"], "left")
            .withColumn("_copy", F.coalesce(F.col("_equal") == F.col("n_nonzero"), F.lit(False))),
            "column-copies",
        )
        copies = judged.where("_copy").select(*keys, "feature_id", "copy_of", "n_nonzero")
        found = copies if found is None else found.unionByName(copies)
        rest = judged.where(~F.col("_copy")).select(*keys, "feature_id", "n_nonzero", "_a", "_b")
    if found is None:
        return rest.select(*keys, "feature_id", F.col("feature_id").alias("copy_of"), "n_nonzero")
    return found


def label_conflicts(rows: DataFrame, keys: Sequence[str] = ("dataset_id",), hot_rows: int = HOT_ROWS) -> DataFrame:
    """Rows whose features also occur with another label: ``keys, row_id, label, n_alike, n_same_label``.

    ``rows`` holds ``keys``, ``row_id``, ``label`` and ``features`` without zero
    cells; rows without any cell are alike too. Counts are taken per content and
    label before the shuffle. Contents with ``hot_rows`` rows or more (often the
    rows without features) are few; they reach the rows by broadcast, so that
    such rows never meet in one task.
    """
    keys = list(keys)
    content = [*keys, "features"]
    counts = rows.groupBy(*content, "label").agg(F.count(F.lit(1)).alias("n_same_label"))
    counts = counts.withColumn("n_alike", F.sum("n_same_label").over(Window.partitionBy(*content)))
    counts = cut_lineage(counts.where(F.col("n_alike") > F.col("n_same_label")), "content-counts")
    hot = F.col("n_alike") >= hot_rows
    rows = rows.select(*keys, "row_id", "label", "features")
    columns = [*keys, "row_id", "label", "n_alike", "n_same_label"]
    frequent = broadcast_if_small(counts.where(hot))
    told = rows.join(frequent, [*content, "label"]).select(*columns)
    others = rows.join(frequent, [*content, "label"], "left_anti").join(counts.where(~hot), [*content, "label"])
    return told.unionByName(others.select(*columns))
