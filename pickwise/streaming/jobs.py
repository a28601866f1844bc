"""Structured Streaming jobs with exactly-once results across restarts.

Each function takes a streaming DataFrame (for example
``spark.readStream.schema(s).parquet(landing_dir)``), the folders to write to
and a checkpoint location, and starts a query. Progress lives in the
checkpoint: after a stop, starting the same function with the same checkpoint
resumes with the first unprocessed input.

Exactly-once comes from idempotent sinks inside ``foreachBatch``:

* append-style outputs write each micro-batch to its own folder
  ``batch=<id>``, replaced if the batch is replayed after a failure;
* merged tables use the bucketed, idempotent merge of
  :mod:`pickwise.plans.incremental`, so replaying a batch changes nothing;
* run metrics use Spark's stateful ``dropDuplicates`` on ``(run_id, row_id)``,
  whose state is part of the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pickwise.operators import scoring
from pickwise.operators import selection as sel
from pickwise.operators.instances import labelled_rows, latest_versions
from pickwise.plans import incremental
from pickwise.sources import dense, libsvm


def _start(df: DataFrame, checkpoint: str, handler, available_now: bool = True) -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _batch_folder(path: str, batch_id: int) -> str:
    return f"{path}/batch={batch_id:09d}"


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All committed micro-batch folders of an append-style sink."""
    return spark.read.parquet(path).drop("batch")


def ingest_libsvm(
    lines: DataFrame, datasets: DataFrame, sink: str, quarantine: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Parse sparse text lines as they land: valid rows to ``sink``, invalid
    lines with their reason to ``quarantine``, one folder per micro-batch."""

    def handle(batch: DataFrame, batch_id: int):
        parsed = libsvm.parse_lines(batch, datasets).persist()
        parsed.where(F.col("reason").isNull()).select(
            "dataset_id", "file_name", "line_no", "label", "features"
        ).write.mode("overwrite").parquet(_batch_folder(sink, batch_id))
        parsed.where(F.col("reason").isNotNull()).select(
            "dataset_id", "file_name", "line_no", "reason"
        ).write.mode("overwrite").parquet(_batch_folder(quarantine, batch_id))
        parsed.unpersist()

    return _start(lines, checkpoint, handle, available_now)


def convert_dense_records(
    lines: DataFrame, datasets: DataFrame, sink: str, quarantine: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Binary-mode conversion of dense records as they land, quarantining
    invalid records, one folder per micro-batch."""

    def handle(batch: DataFrame, batch_id: int):
        parsed = dense.parse_records(batch, datasets).persist()
        dense.convert_binary(parsed.where(F.col("reason").isNull())).write.mode("overwrite").parquet(
            _batch_folder(sink, batch_id)
        )
        parsed.where(F.col("reason").isNotNull()).select(
            "dataset_id", "file_name", "line_no", "reason"
        ).write.mode("overwrite").parquet(_batch_folder(quarantine, batch_id))
        parsed.unpersist()

    return _start(lines, checkpoint, handle, available_now)


def stored_model(spark: SparkSession, train: Callable[[], DataFrame], model: str) -> DataFrame:
    """The model stored at ``model``; trained and stored first if there is none.

    A restarted stream therefore scores with the same weights, whatever the
    training rows have become. The table ``ready`` is written last, so that a
    model whose writing was cut off is trained again.
    """
    try:
        spark.read.parquet(f"{model}/ready")
    except AnalysisException:
        train().write.mode("overwrite").parquet(f"{model}/weights")
        spark.range(1).write.mode("overwrite").parquet(f"{model}/ready")
    return spark.read.parquet(f"{model}/weights")


def score_lines(
    lines: DataFrame,
    datasets: DataFrame,
    train: Callable[[], DataFrame],
    model: str,
    sink: str,
    quarantine: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Score sparse text lines with a linear model as they land.

    ``train`` gives ``dataset_id`` and ``weights`` (feature ids with weights) and
    is called only if no model is stored at ``model``. ``sink`` gets the margin
    of every valid line of a data set with a model, ``quarantine`` the invalid
    lines, one folder per micro-batch each.
    """
    weights = stored_model(lines.sparkSession, train, model)
    known = weights.select("dataset_id").distinct()
    cells = weights.select("dataset_id", F.inline("weights"))
    slices = list(scoring.weight_slices(cells.select("dataset_id", "feature_id", F.array("weight").alias("weights"))))

    def handle(batch: DataFrame, batch_id: int):
        parsed = libsvm.parse_lines(batch, datasets).persist()
        valid = parsed.where(F.col("reason").isNull()).join(known, "dataset_id", "left_semi")
        scored = scoring.add_scores(valid.select("dataset_id", "file_name", "line_no", "features"), slices)
        scored.select("dataset_id", "file_name", "line_no", F.col("scores")[0].alias("margin")).write.mode("overwrite").parquet(
            _batch_folder(sink, batch_id)
        )
        parsed.where(F.col("reason").isNotNull()).select(
            "dataset_id", "file_name", "line_no", "reason"
        ).write.mode("overwrite").parquet(_batch_folder(quarantine, batch_id))
        parsed.unpersist()

    return _start(lines, checkpoint, handle, available_now)


def upsert_instances(instances: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Merge arriving instance versions into the bucketed current table."""

    def handle(batch: DataFrame, batch_id: int):
        incremental.merge_instances(batch, table)

    return _start(instances, checkpoint, handle, available_now)


def maintain_statistics(
    instances: DataFrame, table: str, stats: str, checkpoint: str, available_now: bool = True, on_merged=None
) -> StreamingQuery:
    """Merge arriving versions and refresh the per-bucket selection statistics
    (class sizes, class sums, sums of squares) of the buckets they touch.
    ``on_merged(spark, batch_id, dataset_ids)`` runs after each merge with the
    data sets the batch touched (a list bounded by the catalogue size)."""

    def handle(batch: DataFrame, batch_id: int):
        touched = sorted(r[0] for r in batch.select("dataset_id").distinct().collect())
        incremental.merge_batch(batch, table, stats)
        if on_merged is not None:
            on_merged(batch.sparkSession, batch_id, touched)

    return _start(instances, checkpoint, handle, available_now)


def class_counts(spark: SparkSession, stats: str) -> DataFrame:
    """Class sizes from the maintained statistics."""
    s = spark.read.parquet(stats)
    return s.where(F.col("n_class").isNotNull()).groupBy("dataset_id", "label").agg(
        F.sum("n_class").alias("n_class")
    )


def feature_scores(spark: SparkSession, stats: str) -> DataFrame:
    """First-pick feature scores from the maintained statistics."""
    return incremental.scores_from_totals(incremental.totals(spark, stats))


def refresh_selection(spark: SparkSession, table: str, selection: str, dataset_ids, k: int = 10) -> None:
    """Recompute the stored selection of the given data sets from the current
    table and replace just their folders (``dataset_id=<id>``); other data sets
    keep theirs. A data set left with fewer than two classes keeps a marker row
    with a null step, so no stale picks survive. Rerunning gives the same rows."""
    from pyspark.sql import types as T

    if not dataset_ids:
        return
    current = (
        latest_versions(spark.read.parquet(table))
        .where(F.col("dataset_id").isin(list(dataset_ids)))
    )
    picks = sel.forward_select(labelled_rows(current), k=k)
    markers = spark.createDataFrame([(int(d),) for d in dataset_ids], T.StructType([T.StructField("dataset_id", T.IntegerType())]))
    markers = markers.join(picks.select("dataset_id").distinct(), "dataset_id", "left_anti").select(
        "dataset_id",
        F.lit(None).cast("int").alias("step"),
        F.lit(None).cast("int").alias("feature_id"),
        F.lit(None).cast("double").alias("score"),
    )
    (
        picks.unionByName(markers)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("dataset_id")
        .parquet(selection)
    )


def stored_selection(spark: SparkSession, selection: str) -> DataFrame:
    """The maintained selection: one row per data set and pick."""
    return spark.read.parquet(selection).where(F.col("step").isNotNull()).select(
        "dataset_id", "step", "feature_id", "score"
    )


def run_metrics(scored: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Accuracy per run over distinct ``(run_id, row_id)``: redelivered rows are
    dropped by Spark's stateful de-duplication, the per-run counts are a
    streaming aggregation, and each micro-batch replaces the stored table."""
    per_run = (
        scored.dropDuplicates(["run_id", "row_id"])
        .groupBy("run_id")
        .agg(
            F.min("dataset_id").alias("dataset_id"),
            F.count(F.lit(1)).alias("n"),
            F.sum(F.when(F.col("prediction") == F.col("label"), 1).otherwise(0)).cast("bigint").alias("n_correct"),
        )
    )

    def handle(batch: DataFrame, batch_id: int):
        batch.withColumn("accuracy", F.col("n_correct") / F.col("n")).write.mode("overwrite").parquet(sink)

    writer = (
        per_run.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handle)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
