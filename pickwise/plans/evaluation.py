"""Sampling, classifier training and measurement jobs over a folder of tables.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pickwise.functions.cells import drop_zero_cells
from pickwise.functions.hashing import TWO_POW_32, keep_by_hash, seeded_unit_hash
from pickwise.operators import cutting_planes, linear, metrics, sampling, scoring
from pickwise.operators import selection as sel
from pickwise.operators import stats
from pickwise.operators.instances import clean_label, latest_versions
from pickwise.operators.projection import project_cells, project_per_problem
from pickwise.plans.common import datasets, instances
from pickwise.session import cut_lineage, load_lines, load_table, output_dir
from pickwise.sources import dense, libsvm

KEYS = ("dataset_id",)


def stored_labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current labelled instances with trimmed labels and cells as stored."""
    cur = latest_versions(instances(spark, tables_dir), ("dataset_id", "label", "features"))
    return cur.withColumn("label", clean_label("label")).where(F.col("label").isNotNull())


def with_class_index(rows: DataFrame, meta: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Add ``y``: 1/0 against the positive label where the data set has one,
    else the 0-based rank of the label among the data set's labels (text order)."""
    classes = stats.response_table(rows.select(*keys, "label"), keys).select(*keys, "label", "class_index")
    joined = rows.join(F.broadcast(meta.select("dataset_id", "positive_label")), "dataset_id").join(
        stats.broadcast_if_small(classes), [*keys, "label"]
    )
    return joined.withColumn(
        "y",
        F.when(
            F.col("positive_label").isNotNull(),
            F.when(F.col("label") == F.col("positive_label"), 1).otherwise(0),
        )
        .otherwise(F.col("class_index"))
        .cast("int"),
    ).drop("class_index")


def class_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current labelled instances with their class index ``y``, zero cells dropped.

    They are stored first: training and testing read them several times, and
    choosing the latest versions moves all their cells.
    """
    rows = stored_labelled(spark, tables_dir).withColumn("features", drop_zero_cells("features"))
    return with_class_index(cut_lineage(rows, "labelled-rows"), datasets(spark, tables_dir))


# -- splits and samples --------------------------------------------------------------


def random_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded, repeatable 70/30 train/test assignment of every labelled row."""
    return stored_labelled(spark, tables_dir).select(
        "dataset_id", "row_id", sampling.split_name().alias("split")
    )


def bernoulli_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each labelled row kept independently with probability 0.7 (seed 11)."""
    return sampling.bernoulli_sample(stored_labelled(spark, tables_dir)).select(
        "dataset_id", "row_id", "label", "features"
    )


def _svm_holdout(rows: DataFrame, keys: Sequence[str] = KEYS):
    train = sampling.bernoulli_sample(rows)
    test = sampling.subtract_rows(rows, train, keys)
    return train, test


def subtract_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled rows equal to no sampled training row (copies of a sampled row
    leave too; surviving duplicates stay)."""
    rows = stored_labelled(spark, tables_dir)
    _, test = _svm_holdout(rows)
    return test.select("dataset_id", "row_id", "label", "features")


def svm_test_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per data set: rows, distinct rows, sampled rows, rows left for testing."""
    rows = stored_labelled(spark, tables_dir)
    train, test = _svm_holdout(rows)
    content = F.struct("label", drop_zero_cells("features"))
    n_rows = rows.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("n_rows"))
    n_distinct = (
        rows.select("dataset_id", content.alias("_c")).distinct().groupBy("dataset_id").agg(
            F.count(F.lit(1)).alias("n_distinct")
        )
    )
    n_train = train.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("n_train"))
    n_test = test.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("n_test"))
    return (
        n_rows.join(n_distinct, "dataset_id")
        .join(n_train, "dataset_id", "left")
        .join(n_test, "dataset_id", "left")
        .select(
            "dataset_id",
            "n_rows",
            "n_distinct",
            F.coalesce("n_train", F.lit(0)).cast("bigint").alias("n_train"),
            F.coalesce("n_test", F.lit(0)).cast("bigint").alias("n_test"),
        )
        .withColumn("test_share", F.col("n_test") / F.col("n_rows"))
    )


# -- fixed-weight prediction -----------------------------------------------------------


def predict_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class-mean weights from the training rows; each test row predicted by
    the highest dot product (ties to the lowest class).

    The weights are sent to the rows in slices, so that no cell is shuffled.
    Classes with training rows but no shared feature still compete with score 0.
    """
    rows = class_rows(spark, tables_dir)
    is_train = keep_by_hash(sampling.SEED, F.col("row_id"), sampling.TRAIN_FRACTION)
    train, test = rows.where(is_train), rows.where(~is_train)
    sizes = stats.broadcast_if_small(train.groupBy("dataset_id", "y").agg(F.count(F.lit(1)).alias("_n")))
    n_classes = (sizes.agg(F.max("y")).first()[0] or 0) + 1
    means = (
        train.select("dataset_id", "y", F.inline("features"))
        .groupBy("dataset_id", "y", "feature_id")
        .agg(F.sum("value").alias("_s"))
        .join(sizes, ["dataset_id", "y"])
        .select("dataset_id", "feature_id", F.struct("y", (F.col("_s") / F.col("_n")).alias("w")).alias("_w"))
        .groupBy("dataset_id", "feature_id")
        .agg(F.map_from_entries(F.collect_list("_w")).alias("_w"))
    )
    weights = means.withColumn(
        "weights", F.transform(F.sequence(F.lit(0), F.lit(n_classes - 1)), lambda y: F.coalesce(F.try_element_at("_w", y), F.lit(0.0)))
    )
    scored = scoring.add_scores(test.select("dataset_id", "row_id", "y", "features"), scoring.weight_slices(weights), n_classes)
    classes = stats.broadcast_if_small(sizes.groupBy("dataset_id").agg(F.collect_list("y").alias("_classes")))
    best = F.array_max(F.transform("_classes", lambda y: F.struct(F.get("scores", y).alias("score"), (-y).alias("y"))))
    return scored.join(classes, "dataset_id").select(
        "dataset_id", "row_id", F.col("y").alias("label"), (-best["y"]).cast("int").alias("prediction")
    )


# -- linear SVM -----------------------------------------------------------------------


def _binary_rows(spark, tables_dir, drop_zeros=True):
    meta = datasets(spark, tables_dir).where(F.col("positive_label").isNotNull())
    rows = stored_labelled(spark, tables_dir).join(
        F.broadcast(meta.select("dataset_id", "positive_label")), "dataset_id"
    )
    rows = rows.withColumn(
        "y", F.when(F.col("label") == F.col("positive_label"), 1).otherwise(0).cast("int")
    )
    if drop_zeros:
        rows = rows.withColumn("features", drop_zero_cells("features"))
    return rows


def _weights_table(models: linear.ModelSet, weights: dict, extra: dict, extra_schema: str) -> DataFrame:
    """``(dataset_id, <extra>, weights array<struct<feature_id, weight>>)`` over
    the features with a non-zero cell in a model's training rows, zeros included.

    The table is built from the driver-side parameters (one entry per training
    feature, bounded by the declared width) through Arrow.
    """
    import numpy as np
    import pyarrow as pa

    feats = models.training_features()
    keys = [k for k in models.order if k in weights]
    offsets, fids, ws = [0], [], []
    for k in keys:
        f = feats.get(k, np.zeros(0, dtype=np.int64))
        w = np.asarray(weights[k])
        fids.append(f.astype(np.int32))
        ws.append(w[f - 1] if len(f) else np.zeros(0))
        offsets.append(offsets[-1] + len(f))
    cells = pa.StructArray.from_arrays(
        [pa.array(np.concatenate(fids) if fids else np.zeros(0, np.int32), pa.int32()),
         pa.array(np.concatenate(ws) if ws else np.zeros(0), pa.float64())],
        names=["feature_id", "weight"],
    )
    columns = {"dataset_id": pa.array([k[0] for k in keys], pa.int32())}
    for name, typ in [c.strip().split(" ") for c in extra_schema.split(",")]:
        arrow_type = {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64()}[typ]
        columns[name] = pa.array([extra[k][name] for k in keys], arrow_type)
    columns["weights"] = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), cells)
    return models.spark.createDataFrame(pa.table(columns))


def _svm_gd(rows: DataFrame, keys=KEYS):
    train, test = _svm_holdout(rows, keys)
    models = linear.ModelSet(train, keys, n_classes=2)
    fitted = linear.svm_gradient_descent(models)
    models.unpersist()
    return models, fitted, train, test


def fit_linear_svm_gd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100-step full-batch hinge-loss recurrence per binary data set."""
    rows = _binary_rows(spark, tables_dir)
    train = sampling.bernoulli_sample(rows)
    models = linear.ModelSet(train, KEYS, n_classes=2)
    fitted = linear.svm_gradient_descent(models)
    extra = {k: {"n_train": models.n[k], "iterations": it} for k, (_, it) in fitted.items()}
    out = _weights_table(models, {k: w for k, (w, _) in fitted.items()}, extra, "n_train bigint, iterations int")
    models.unpersist()
    return out


def fit_linear_svm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hinge-loss optimum (L2 weight 0.01, no intercept) per binary data set."""
    rows = _binary_rows(spark, tables_dir)
    train = sampling.bernoulli_sample(rows)
    models = linear.ModelSet(train, KEYS, n_classes=2)
    fitted = cutting_planes.fit_linear_svm(models)
    extra = {k: {"n_train": models.n[k], "objective": float(obj)} for k, (_, obj, _) in fitted.items()}
    out = _weights_table(models, {k: w for k, (w, _, _) in fitted.items()}, extra, "n_train bigint, objective double")
    models.unpersist()
    return out


def _margins(rows: DataFrame, keys=KEYS):
    models, fitted, train, test = _svm_gd(rows, keys)
    scored = models.predict(test, {k: w for k, (w, _) in fitted.items()})
    return models, scored


def predict_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw margin of every hold-out row of each binary data set."""
    _, scored = _margins(_binary_rows(spark, tables_dir, drop_zeros=False))
    return scored.select("dataset_id", "row_id", F.col("y").alias("label"), "margin")


def _svm_report(models, scored, keys=KEYS):
    spark = scored.sparkSession
    schema = T.StructType(
        [T.StructField(f.name, f.dataType) for f in models.key_fields]
        + [T.StructField("n_train", T.LongType())]
    )
    n_train = spark.createDataFrame([k + (models.n[k],) for k in models.n], schema)
    curves = metrics.curve_areas(
        scored.select(*keys, "row_id", F.col("margin").alias("score"), "y"), keys
    ).select(*keys, F.col("n").alias("n_test"), "auroc", "aupr")
    return n_train.join(curves, list(keys), "left").select(
        *keys, "n_train", F.coalesce("n_test", F.lit(0)).cast("bigint").alias("n_test"), "auroc", "aupr"
    )


def evaluate_svm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample, subtract copies, train the SVM recurrence, report both curve areas."""
    models, scored = _margins(_binary_rows(spark, tables_dir))
    return _svm_report(models, scored)


def evaluate_svm_selected(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The SVM measurement on each binary data set reduced to its selected features."""
    rows = _binary_rows(spark, tables_dir)
    picks = sel.forward_select(rows.select("dataset_id", "label", "features"), k=k)
    reduced = project_per_problem(rows, picks, KEYS)
    models, scored = _margins(reduced)
    return _svm_report(models, scored)


# -- logistic regression ----------------------------------------------------------------


def _logistic_holdout(rows: DataFrame, keys, is_train: F.Column):
    """Train on the rows where ``is_train`` holds, predict the others; rows carry ``y``.

    The most frequent class of the training rows (the lowest of equally frequent
    ones) is predicted for a row without features, which says nothing to a model
    without intercept, and for all rows of a model that is right on fewer
    training rows than that class has.
    """
    keys = list(keys)
    rows = rows.withColumn("_train", is_train)
    train, test = rows.where("_train"), rows.where(~F.col("_train"))
    models = linear.ModelSet(train, keys)
    weights, _ = linear.fit_logistic(models)
    models.unpersist()
    # One row per model in these tables.
    sizes = train.groupBy(*keys, "y").agg(F.count(F.lit(1)).alias("n"))
    usual = sizes.groupBy(*keys).agg(F.max(F.struct("n", (-F.col("y")).alias("y"))).alias("_most"))
    right = models.predict(train, weights).groupBy(*keys).agg(F.count_if(F.col("prediction") == F.col("y")).alias("_right"))
    usual = stats.broadcast_if_small(
        usual.join(right, keys).select(*keys, (-F.col("_most.y")).alias("_usual"), (F.col("_right") < F.col("_most.n")).alias("_worse"))
    )
    predicted = models.predict(test, weights).join(usual, keys)
    plain = F.col("_worse") | (F.size("features") == 0)
    predicted = predicted.withColumn("prediction", F.when(plain, F.col("_usual")).otherwise(F.col("prediction")))
    return train, predicted.drop("_usual", "_worse")


def _is_train(key: F.Column) -> F.Column:
    return keep_by_hash(sampling.SEED, key, sampling.TRAIN_FRACTION)


def _accuracy_report(train, predicted, keys):
    counts = predicted.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sum(F.when(F.col("prediction") == F.col("y"), 1).otherwise(0)).cast("bigint").alias("n_correct"),
    )
    n_train = train.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_train"))
    return n_train.join(counts, list(keys), "left").select(
        *keys,
        "n_train",
        F.coalesce("n_test", F.lit(0)).cast("bigint").alias("n_test"),
        F.coalesce("n_correct", F.lit(0)).cast("bigint").alias("n_correct"),
        (F.col("n_correct") / F.col("n_test")).alias("accuracy"),
    )


def evaluate_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashed 70/30 split, logistic regression, hold-out accuracy per data set."""
    rows = class_rows(spark, tables_dir)
    train, predicted = _logistic_holdout(rows, KEYS, _is_train(F.col("row_id")))
    return _accuracy_report(train, predicted, KEYS)


def fit_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic regression (no intercept, no regularisation) on each data set's
    hashed 70% training rows.

    One row per data set: ``n_train``, ``n_classes``, the mean training log
    loss and, per weight vector, the weights of the features seen in training
    (``vector`` 0 for two-class models, else the class index).
    """
    import numpy as np

    rows = class_rows(spark, tables_dir)
    train = rows.where(keep_by_hash(sampling.SEED, F.col("row_id"), sampling.TRAIN_FRACTION))
    models = linear.ModelSet(train, KEYS)
    weights, losses = linear.fit_logistic(models)
    tables = []
    for vec in range(max(models.vectors(k) for k in weights)):
        part = {k: w[vec * models.dim[k] : (vec + 1) * models.dim[k]] for k, w in weights.items() if models.vectors(k) > vec}
        extra = {
            k: {"n_train": models.n[k], "n_classes": models.classes[k], "train_loss": losses[k], "vector": vec}
            for k in part
        }
        tables.append(
            _weights_table(models, part, extra, "n_train bigint, n_classes int, train_loss double, vector int")
        )
    models.unpersist()
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t)
    return out.select("dataset_id", "vector", "n_train", "n_classes", "train_loss", "weights")


def accuracy_by_selection_size(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Hold-out logistic accuracy with each data set reduced to its first t picks,
    t = 1..k: all (data set, t) models train together in the same jobs."""
    rows = class_rows(spark, tables_dir)
    picks = sel.forward_select(rows.select("dataset_id", "label", "features"), k=k)
    prefixes = (
        picks.alias("a")
        .join(picks.alias("b"), (F.col("a.dataset_id") == F.col("b.dataset_id")) & (F.col("b.step") <= F.col("a.step")))
        .groupBy(F.col("a.dataset_id").alias("dataset_id"), F.col("a.step").alias("t"))
        .agg(F.array_sort(F.collect_list("b.feature_id")).alias("_chosen"))
    )
    # Stored with the cells of all picks, from which those of each model are taken.
    picked = picks.groupBy("dataset_id").agg(F.collect_set("feature_id").alias("_picked"))
    held = F.filter("features", lambda c: F.array_contains("_picked", c["feature_id"]))
    rows = rows.join(F.broadcast(picked), "dataset_id").select("dataset_id", "row_id", "y", held.alias("features"))
    rows = cut_lineage(rows, "picked-cells")
    reduced = rows.join(stats.broadcast_if_small(prefixes), "dataset_id").withColumn(
        "features", project_cells(F.col("features"), F.col("_chosen"))
    ).withColumn("t", F.col("t").cast("int"))
    keys = ("dataset_id", "t")
    train, predicted = _logistic_holdout(reduced, keys, _is_train(F.col("row_id")))
    return _accuracy_report(train, predicted, keys).select("dataset_id", "t", "n_test", "accuracy")


def convert_select_evaluate(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Dense records converted to binary sparse rows, k features selected, then
    hold-out logistic accuracy on the reduced rows; every stage written."""
    target = output_dir(spark, "convert_select_evaluate")
    records = dense.valid_records(load_lines(spark, tables_dir, "dense_lines"), datasets(spark, tables_dir))
    dense.convert_binary(records).write.mode("overwrite").parquet(f"{target}/converted")
    rows = spark.read.parquet(f"{target}/converted")
    picks = sel.forward_select(rows.select("dataset_id", "label", "features"), k=k)
    picks.write.mode("overwrite").parquet(f"{target}/selection")
    picks = spark.read.parquet(f"{target}/selection")
    reduced = project_per_problem(rows, picks, KEYS).withColumn("y", F.col("label").cast("int"))
    reduced.write.mode("overwrite").parquet(f"{target}/reduced")
    reduced = spark.read.parquet(f"{target}/reduced")
    row_key = F.concat(F.col("file_name"), F.lit(":"), F.col("line_no").cast("string"))
    train, predicted = _logistic_holdout(reduced, KEYS, _is_train(row_key))
    report = _accuracy_report(train, predicted, KEYS)
    selected = picks.groupBy("dataset_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("step", "feature_id"))), lambda s: s["feature_id"]).alias("selected")
    )
    none = F.array().cast("array<int>")
    return report.join(selected, "dataset_id", "left").select(
        "dataset_id", F.coalesce("selected", none).alias("selected"), "n_test", "accuracy"
    )


def evaluate_files(spark: SparkSession, path: str, train_shares: Sequence[float] = (sampling.TRAIN_FRACTION,)) -> DataFrame:
    """Measure both classifiers on the sparse text files under ``path``, for each training share.

    Several data sets may lie under ``path`` (:func:`~pickwise.sources.libsvm.read_data_sets`).
    A line trains if the seeded hash of its file name and line number falls into
    the share. Returns per data set and share ``n_train, n_test, accuracy`` (of
    logistic regression), ``n_unseen`` (lines equal to no training line) and, for
    data sets with two labels, ``auroc`` and ``aupr`` of the linear SVM on the
    unseen lines. Measures are null where there is nothing to train on or to test.
    """
    parsed = libsvm.parse_lines(libsvm.read_data_sets(spark, path), None).where(F.col("reason").isNull())
    parsed = cut_lineage(parsed.drop("reason"), "text-rows")
    # One row per class.
    classes = stats.broadcast_if_small(stats.response_table(parsed).select("dataset_id", "label", "class_index", "n_classes"))
    keys = ["dataset_id", "train_share"]
    line = F.concat_ws(":", "file_name", F.col("line_no").cast("string"))
    shares = F.array(*[F.lit(float(p)) for p in train_shares])
    rows = parsed.join(classes, ["dataset_id", "label"]).select(
        "dataset_id", F.explode(shares).alias("train_share"), "n_classes", "label", F.col("class_index").alias("y"), "features",
        seeded_unit_hash(sampling.SEED, line).alias("_hash"),
    )
    rows = rows.withColumn("_trains", F.col("_hash") < F.col("train_share") * TWO_POW_32).drop("_hash").persist()
    counts = rows.groupBy(*keys).agg(F.count_if("_trains").alias("n_train"), F.count_if(~F.col("_trains")).alias("n_test"))
    train, predicted = _logistic_holdout(rows, keys, F.col("_trains"))
    accuracies = _accuracy_report(train, predicted, keys).select(*keys, "accuracy")
    unseen = sampling.subtract_rows(rows, rows.where("_trains"), keys)
    n_unseen = unseen.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_unseen"))
    out = counts.join(accuracies, keys, "left").join(n_unseen, keys, "left")
    binary = rows.where((F.col("n_classes") == 2) & F.col("_trains"))
    if binary.isEmpty():
        out = out.withColumns({"auroc": F.lit(None).cast("double"), "aupr": F.lit(None).cast("double")})
    else:
        models = linear.ModelSet(binary, keys, n_classes=2)
        fitted = linear.svm_gradient_descent(models)
        models.unpersist()
        scored = models.predict(unseen.where("n_classes = 2"), {k: w for k, (w, _) in fitted.items()})
        areas = metrics.curve_areas(scored.select(*keys, F.round("margin", 9).alias("score"), "y"), keys)
        out = out.join(areas.select(*keys, "auroc", "aupr"), keys, "left")
    measured = F.col("n_test") > 0
    out = out.select(
        *keys, "n_train", "n_test", "accuracy", F.coalesce("n_unseen", F.lit(0)).cast("long").alias("n_unseen"),
        F.when(measured, F.col("auroc")).alias("auroc"), F.when(measured, F.col("aupr")).alias("aupr"),
    )
    out = cut_lineage(out, "text-measures")
    rows.unpersist()
    return out


# -- scored-row metrics ------------------------------------------------------------------


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of correct predictions per classifier run (redeliveries once)."""
    return metrics.accuracy(load_table(spark, tables_dir, "scored_rows")).select(
        "run_id", "dataset_id", "n", "n_correct", "accuracy"
    )


def class_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall and F1 per class of each run, because accuracy hides rare classes."""
    return metrics.class_metrics(load_table(spark, tables_dir, "scored_rows"))


def _binary_scored(spark, tables_dir):
    meta = datasets(spark, tables_dir).where(F.col("positive_label").isNotNull()).select("dataset_id")
    scored = load_table(spark, tables_dir, "scored_rows").join(F.broadcast(meta), "dataset_id", "left_semi")
    scored = metrics.distinct_scored(scored).where(F.col("score").isNotNull())
    return scored.withColumn("y", F.when(F.col("label") == 1, 1).otherwise(0))


def _areas(spark, tables_dir):
    scored = _binary_scored(spark, tables_dir)
    runs = scored.groupBy("run_id").agg(F.first("dataset_id").alias("dataset_id"))
    return metrics.curve_areas(scored, ("run_id",)).join(runs, "run_id")


def area_under_roc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area under the ROC curve of each binary run's scores."""
    return _areas(spark, tables_dir).select("run_id", "dataset_id", "n", "auroc")


def area_under_pr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area under the precision-recall curve of each binary run's scores."""
    return _areas(spark, tables_dir).select("run_id", "dataset_id", "n", "aupr")


# -- approximate screening ---------------------------------------------------------------


def approx_distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct (label, non-zero cells) per data set (HyperLogLog++,
    1% relative standard deviation), with the exact row count."""
    rows = stored_labelled(spark, tables_dir)
    content = F.xxhash64("label", drop_zero_cells("features"))
    return rows.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(content, 0.01).cast("bigint").alias("est_distinct"),
    )


def approx_frequent_features(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` most frequent features per data set with their counts.

    Counts are exact (a partial aggregation per feature) and the per-data-set
    ranking is a window limited to ``top`` rows, which Spark applies before the
    shuffle; the result meets any approximate tolerance.
    """
    from pyspark.sql import Window

    rows = stored_labelled(spark, tables_dir).withColumn("features", drop_zero_cells("features"))
    counts = (
        rows.select("dataset_id", F.explode(F.transform("features", lambda c: c["feature_id"])).alias("feature_id"))
        .groupBy("dataset_id", "feature_id")
        .agg(F.count(F.lit(1)).alias("est_count"))
    )
    order = Window.partitionBy("dataset_id").orderBy(F.col("est_count").desc(), F.col("feature_id"))
    return counts.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= top).drop("_r")


def approx_first_scores(spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: int = 11) -> DataFrame:
    """First-pick feature scores estimated from a seeded ``fraction`` of the rows
    (class sizes and responses taken from the sample), for fast screening."""
    rows = stored_labelled(spark, tables_dir).withColumn("features", drop_zero_cells("features"))
    sample = rows.where(keep_by_hash(seed, F.col("row_id"), fraction))
    responses, moments = stats.feature_statistics(sample)
    multi = responses.where(F.col("n_classes") >= 2).select("dataset_id").distinct()
    n_sampled = sample.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("n_sampled"))
    return (
        stats.first_scores(moments)
        .join(multi, "dataset_id", "left_semi")
        .join(n_sampled, "dataset_id")
        .select("dataset_id", "feature_id", "score", "n_sampled")
    )


# -- reference SQL (DuckDB, over views named after the tables) -----------------------------

# Current labelled instances (trimmed label, cells as stored) and the seeded
# 70% hash split, shared by the sampling queries below.
CURRENT_SPLIT_SQL = """
WITH cur AS (
    SELECT * FROM instances
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) = 1
), lab AS (
    SELECT row_id, dataset_id, trim(label) AS label, features,
           list_filter(features, lambda c: c.value <> 0) AS content,
           ('0x' || substr(md5('11:' || row_id::VARCHAR), 1, 8))::UBIGINT < 0.7 * 4294967296 AS is_train
    FROM cur
    WHERE label IS NOT NULL AND trim(label) <> ''
), test AS (
    SELECT l.* FROM lab l
    WHERE NOT EXISTS (
        SELECT 1 FROM lab r
        WHERE r.is_train AND r.dataset_id = l.dataset_id AND r.label = l.label AND r.content = l.content
    )
)
"""

RANDOM_SPLIT_SQL = CURRENT_SPLIT_SQL + """
SELECT dataset_id, row_id, CASE WHEN is_train THEN 'train' ELSE 'test' END AS split FROM lab
"""

SVM_TEST_SHARE_SQL = CURRENT_SPLIT_SQL + """
, n AS (SELECT dataset_id, count(*)::BIGINT AS n_rows,
               count(DISTINCT (label, content))::BIGINT AS n_distinct,
               sum(CASE WHEN is_train THEN 1 ELSE 0 END)::BIGINT AS n_train
        FROM lab GROUP BY dataset_id),
  t AS (SELECT dataset_id, count(*)::BIGINT AS n_test FROM test GROUP BY dataset_id)
SELECT n.dataset_id, n.n_rows, n.n_distinct, n.n_train, coalesce(t.n_test, 0)::BIGINT AS n_test,
       coalesce(t.n_test, 0) / n.n_rows AS test_share
FROM n LEFT JOIN t USING (dataset_id)
"""

ACCURACY_SQL = """
SELECT run_id, min(dataset_id) AS dataset_id, count(*)::BIGINT AS n,
       sum(CASE WHEN prediction = label THEN 1 ELSE 0 END)::BIGINT AS n_correct,
       sum(CASE WHEN prediction = label THEN 1 ELSE 0 END) / count(*) AS accuracy
FROM (SELECT DISTINCT ON (run_id, row_id) * FROM scored_rows)
GROUP BY run_id
"""

CLASS_METRICS_SQL = """
WITH s AS (SELECT DISTINCT ON (run_id, row_id) * FROM scored_rows),
sides AS (
    SELECT run_id, dataset_id, label AS class, 1 AS l, 0 AS p, (label = prediction)::INT AS c FROM s
    UNION ALL SELECT run_id, dataset_id, prediction, 0, 1, 0 FROM s
)
SELECT run_id, dataset_id, class, sum(l)::BIGINT AS n_label, sum(p)::BIGINT AS n_predicted, sum(c)::BIGINT AS n_correct,
       sum(c) / nullif(sum(p), 0) AS precision, sum(c) / nullif(sum(l), 0) AS recall, 2 * sum(c) / (sum(l) + sum(p)) AS f1
FROM sides GROUP BY run_id, dataset_id, class
"""

# Running positive and negative counts per distinct score of each binary run.
CURVE_POINTS_SQL = """
WITH s AS (
    SELECT DISTINCT ON (run_id, row_id) * FROM scored_rows
), b AS (
    SELECT * FROM s
    WHERE score IS NOT NULL
      AND dataset_id IN (SELECT dataset_id FROM datasets WHERE positive_label IS NOT NULL)
), g AS (
    SELECT run_id, min(dataset_id) AS dataset_id, score,
           sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS pos,
           sum(CASE WHEN label = 1 THEN 0 ELSE 1 END) AS neg
    FROM b GROUP BY run_id, score
), c AS (
    SELECT *, sum(pos) OVER (PARTITION BY run_id ORDER BY score DESC) AS tp,
              sum(neg) OVER (PARTITION BY run_id ORDER BY score DESC) AS fp
    FROM g
), r AS (
    SELECT run_id, min(dataset_id) AS dataset_id, sum(pos + neg)::BIGINT AS n,
           sum(pos) AS p, sum(neg) AS q,
           sum(neg * (tp - pos + pos / 2.0)) AS roc,
           sum(pos * (tp / (tp + fp)
                      + CASE WHEN tp - pos + fp - neg = 0 THEN tp / (tp + fp)
                             ELSE (tp - pos) / (tp - pos + fp - neg) END) / 2.0) AS pr
    FROM c GROUP BY run_id
)
"""

AREA_UNDER_ROC_SQL = CURVE_POINTS_SQL + """
SELECT run_id, dataset_id, n, CASE WHEN p > 0 AND q > 0 THEN roc / (p * q) END AS auroc FROM r
"""

AREA_UNDER_PR_SQL = CURVE_POINTS_SQL + """
SELECT run_id, dataset_id, n, CASE WHEN p > 0 THEN pr / p END AS aupr FROM r
"""
