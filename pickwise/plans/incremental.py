"""Incrementally maintained tables: current instances and selection statistics.

Delivered versions are appended to a log, stored as Parquet in ``bucket`` folders
by a hash of ``row_id``. Nothing in the log is ever replaced: the current table is
the version with the greatest ``loaded_at`` of each ``row_id``. Versions that the log
holds already are not appended again, so applying a batch twice, or batches in any
order, gives the same table. After a crash the log holds all or a part of the last
batch; applying it again adds what is missing.

Per-bucket statistics are kept beside the log. A batch recomputes those of the
buckets that it touches, from all versions in them.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from pickwise.operators import stats
from pickwise.operators.instances import INSTANCE_COLUMNS, labelled_rows, latest_versions
from pickwise.session import load_table, output_dir

BUCKETS = 64


def bucket_of(row_id: str = "row_id"):
    return F.pmod(F.xxhash64(F.col(row_id)), F.lit(BUCKETS)).cast("int")


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def merge_instances(batch: DataFrame, table_path: str) -> list[int]:
    """Append the versions of a batch that the log does not hold yet.

    Returns the buckets of the batch, those of known versions included.
    """
    spark = batch.sparkSession
    incoming = batch.select(*INSTANCE_COLUMNS).withColumn("bucket", bucket_of())
    touched = sorted(r[0] for r in incoming.select("bucket").distinct().collect())
    if not touched:
        return []
    rows = incoming.withColumn("_known", F.lit(False))
    stored = _read_or_none(spark, table_path)
    if stored is not None:
        known = stored.where(F.col("bucket").isin(touched)).select("bucket", "row_id", "loaded_at", F.lit(True).alias("_known"))
        rows = rows.unionByName(known, allowMissingColumns=True)
    # Dealt by bucket, rows move once, and each bucket gets one file a batch.
    version = ["bucket", "row_id", "loaded_at"]
    rest = [c for c in INSTANCE_COLUMNS if c not in version]
    new = rows.repartition("bucket").groupBy(*version).agg(F.bool_or("_known").alias("_known"), F.first(F.struct(*rest)).alias("_rest"))
    new = new.where(~F.col("_known")).select(*version, "_rest.*").select(*INSTANCE_COLUMNS, "bucket")
    new.write.mode("append").partitionBy("bucket").parquet(table_path)
    return touched


def current_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The latest version of every row id, with the number of its versions (``n_versions``)."""
    columns = [c for c in INSTANCE_COLUMNS if c != "row_id"]
    return latest_versions(spark.read.parquet(table_path), columns, count_versions=True)


def bucket_statistics(table: DataFrame, buckets: list[int]) -> DataFrame:
    """Per bucket: class sizes and per-class feature sums of the labelled rows.

    Rows with ``feature_id`` null carry the class size only. Every bucket has a row
    without any values, so that a bucket left without labelled rows is replaced too.
    """
    rows = labelled_rows(latest_versions(table.where(F.col("bucket").isin(buckets)), keys=("bucket", "row_id")))
    sizes = rows.groupBy("bucket", "dataset_id", "label").agg(F.count(F.lit(1)).alias("n_class"))
    sums = stats.class_feature_sums(rows, ("bucket", "dataset_id"))
    empty = table.sparkSession.createDataFrame([(b,) for b in buckets], "bucket int")
    found = sums.unionByName(sizes, allowMissingColumns=True).unionByName(empty, allowMissingColumns=True)
    # Only sums move, and each bucket gets one file.
    return found.repartition("bucket")


def merge_batch(batch: DataFrame, table_path: str, stats_path: str) -> None:
    """Merge a batch into the table and refresh the statistics of its buckets."""
    spark = batch.sparkSession
    touched = merge_instances(batch, table_path)
    if touched:
        table = spark.read.parquet(table_path)
        (
            bucket_statistics(table, touched)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket")
            .parquet(stats_path)
        )


def totals(spark: SparkSession, stats_path: str) -> DataFrame:
    """Sum the per-bucket statistics: ``(dataset_id, label, feature_id,
    n_class, value_sum, sum_sq)`` with sum_sq over the whole data set, for
    every class and every feature occurring in the data set."""
    s = spark.read.parquet(stats_path)
    sizes = s.where(F.col("n_class").isNotNull()).groupBy("dataset_id", "label").agg(
        F.sum("n_class").alias("n_class")
    )
    sums = s.where(F.col("feature_id").isNotNull()).groupBy("dataset_id", "label", "feature_id").agg(
        F.sum("value_sum").alias("value_sum"), F.sum("sum_sq").alias("_sq")
    )
    sq = sums.groupBy("dataset_id", "feature_id").agg(F.sum("_sq").alias("sum_sq"))
    # One row per class: broadcast after a size check, so the data-set-keyed
    # join never gathers a wide data set's features into one task.
    grid = sq.join(stats.broadcast_if_small(sizes), "dataset_id")
    return grid.join(sums.drop("_sq"), ["dataset_id", "label", "feature_id"], "left").select(
        "dataset_id", "label", "feature_id", "n_class",
        F.coalesce("value_sum", F.lit(0.0)).alias("value_sum"), "sum_sq",
    )


def scores_from_totals(t: DataFrame) -> DataFrame:
    """First-pick scores from summed statistics (centered response)."""
    cls = t.select("dataset_id", "label", "n_class").distinct()
    responses = stats.responses_from_sizes(cls)
    sums = t.select("dataset_id", "label", "feature_id", "value_sum", F.lit(0.0).alias("sum_sq"))
    moments = (
        stats.feature_moments(sums, stats.broadcast_if_small(responses))
        .drop("v")
        .join(t.select("dataset_id", "feature_id", F.col("sum_sq").alias("v")).distinct(), ["dataset_id", "feature_id"])
    )
    return stats.first_scores(moments)


# -- jobs over a folder of tables ----------------------------------------------------------


def input_tag(tables_dir: str) -> str:
    """Stable folder name for state kept about one input folder."""
    return hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:16]


def _instance_batches(instances: DataFrame):
    """Natural delivery batches: the quarter in which each version landed."""
    quarter = F.concat(F.year("loaded_at").cast("string"), F.lit("-"), F.quarter("loaded_at").cast("string"))
    keys = sorted(r[0] for r in instances.select(quarter.alias("q")).distinct().collect())
    return [(k, instances.where(quarter == F.lit(k))) for k in keys]


def upsert_instances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every delivered version into the current-instance table, batch by
    batch (by landing quarter), then re-apply the last batch to show that a
    rerun changes nothing."""
    instances = load_table(spark, tables_dir, "instances")
    target = output_dir(spark, "upsert_instances", input_tag(tables_dir), "table")
    batches = _instance_batches(instances)
    for _, batch in batches:
        merge_instances(batch, target)
    if batches:
        merge_instances(batches[-1][1], target)
    return current_table(spark, target)


def merge_feature_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mergeable selection statistics kept batch by batch: per data set, class
    and occurring feature, the class size, the class's value sum and the data
    set's sum of squares; equal to a full recomputation."""
    instances = load_table(spark, tables_dir, "instances")
    base = output_dir(spark, "merge_feature_statistics", input_tag(tables_dir))
    table, stats_path = f"{base}/table", f"{base}/stats"
    batches = _instance_batches(instances)
    for _, batch in batches:
        merge_batch(batch, table, stats_path)
    if batches:
        merge_batch(batches[0][1], table, stats_path)
    return totals(spark, stats_path)
