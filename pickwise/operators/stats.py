"""Class and feature statistics that selection starts from.

All of them derive from one reduction of the cells, keyed by
``(problem keys, label, feature_id)``: the class sums ``M_cj``, the occurrence
counts and the sums of squares. That table has at most
``classes x features`` rows per problem, whatever the row count, so every later
statistic (response products ``E``, sums of squares ``v``, first scores) is
computed on it instead of on the instances.

A *problem* is one independent selection task, identified by ``keys``
(``dataset_id`` by default; ``dataset_id`` and quarter for drift studies). All
problems are handled by the same Spark jobs at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pickwise.functions.cells import sum_of_squares

ENCODINGS = ("centered", "own_class")

# Largest small table (rows) that is broadcast to every task; beyond it a
# shuffle join is used instead. The tables checked here have one row per class,
# pivot or partition, far below this bound.
BROADCAST_ROW_LIMIT = 50_000


def broadcast_if_small(df: DataFrame, limit_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast a small table only after checking its size.

    At most ``limit_rows + 1`` rows are fetched; when the table fits, it is
    rebuilt as a local relation and hinted for broadcast (computed once, no
    cache left behind, lineage cut). Otherwise the table is returned as it is
    and Spark joins it with a shuffle.
    """
    rows = df.limit(limit_rows + 1).collect()
    if len(rows) <= limit_rows:
        return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema))
    return df


def cells(rows: DataFrame, keys: Sequence[str], with_label: bool = True) -> DataFrame:
    """Explode rows into ``(keys, [label,] feature_id, value)`` cells."""
    cols = [*keys, "label"] if with_label else list(keys)
    return rows.select(*cols, F.inline("features"))


def class_sizes(rows: DataFrame, keys: Sequence[str] = ("dataset_id",)) -> DataFrame:
    """Rows per ``(keys, label)`` as ``n_class``."""
    return rows.groupBy(*keys, "label").agg(F.count(F.lit(1)).alias("n_class"))


def response_table(
    rows: DataFrame, keys: Sequence[str] = ("dataset_id",), encoding: str = "centered"
) -> DataFrame:
    """Per class: size, response values and the class's response vector.

    ``off = -sqrt(n_c)/n`` and ``on = 1/sqrt(n_c) + off``. Classes are ordered by
    label text. Under ``"centered"`` a row of class c gets ``on_c`` at c's
    position and ``off_b`` at every other class b's position, so every response
    column sums to zero. Under ``"own_class"`` it gets ``[on_c, off_c]``.
    """
    return responses_from_sizes(class_sizes(rows, keys), keys, encoding)


def responses_from_sizes(
    sizes: DataFrame, keys: Sequence[str] = ("dataset_id",), encoding: str = "centered"
) -> DataFrame:
    """:func:`response_table` from a class-size table ``(keys, label, n_class)``.

    The window functions run on the class table (one row per class), never on
    the instances.
    """
    if encoding not in ENCODINGS:
        raise ValueError(f"encoding must be one of {ENCODINGS}, got {encoding!r}")
    by_problem = Window.partitionBy(*keys)
    t = (
        sizes.withColumn("n_rows", F.sum("n_class").over(by_problem))
        .withColumn("n_classes", F.count(F.lit(1)).over(by_problem).cast("int"))
        .withColumn(
            "class_index",
            (F.row_number().over(by_problem.orderBy("label")) - 1).cast("int"),
        )
        .withColumn("off_value", -F.sqrt("n_class") / F.col("n_rows"))
        .withColumn("on_value", F.lit(1.0) / F.sqrt("n_class") + F.col("off_value"))
    )
    if encoding == "own_class":
        return t.withColumn("response", F.array("on_value", "off_value"))
    offs = F.array_sort(
        F.collect_list(F.struct("class_index", "off_value")).over(
            by_problem.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
    )
    return t.withColumn("_offs", offs).withColumn(
        "response",
        F.transform(
            "_offs",
            lambda o: F.when(o["class_index"] == F.col("class_index"), F.col("on_value")).otherwise(
                o["off_value"]
            ),
        ),
    ).drop("_offs")


def class_feature_sums(rows: DataFrame, keys: Sequence[str] = ("dataset_id",)) -> DataFrame:
    """The one pass over cells: per ``(keys, label, feature_id)`` the value sum,
    the number of rows where the feature occurs and the sum of squares.

    Partial aggregation runs before the shuffle, so each task sends at most one
    row per class and feature it saw.
    """
    return (
        cells(rows, keys)
        .groupBy(*keys, "label", "feature_id")
        .agg(
            F.sum("value").alias("value_sum"),
            F.count(F.lit(1)).alias("n_rows"),
            F.sum(F.col("value") * F.col("value")).alias("sum_sq"),
        )
    )


def sum_arrays(parts: Column) -> Column:
    """Element-wise sum of a non-empty list of equally long double arrays."""
    return F.aggregate(
        parts,
        F.array_repeat(F.lit(0.0), F.size(F.element_at(parts, 1))),
        lambda acc, a: F.zip_with(acc, a, lambda x, y: x + y),
    )


def feature_moments(
    class_sums: DataFrame,
    responses: DataFrame,
    keys: Sequence[str] = ("dataset_id",),
    extra: Sequence[str] = (),
) -> DataFrame:
    """Per ``(keys, extra, feature_id)``: ``E`` = response products as an array in
    response-column order, and ``v`` = the sum of squares. ``extra`` names columns
    of ``class_sums`` alone, such as a fold.

    ``E_j = sum_c response_c * M_cj``; classes where the feature never occurs
    contribute nothing to the sum, yet ``E_cj`` itself may be non-zero, which this
    form gets right without materialising absent classes.
    """
    joined = class_sums.join(
        responses.select(*keys, "label", "response"), [*keys, "label"]
    ).select(
        *keys,
        *extra,
        "feature_id",
        "sum_sq",
        F.transform("response", lambda r: r * F.col("value_sum")).alias("_part"),
    )
    return (
        joined.groupBy(*keys, *extra, "feature_id")
        .agg(F.collect_list("_part").alias("_parts"), F.sum("sum_sq").alias("v"))
        .select(*keys, *extra, "feature_id", sum_arrays(F.col("_parts")).alias("e"), "v")
    )


def score_expr(g: str = "e", w: str = "v") -> Column:
    """``|g|^2 / w``: the share of the response a (residual) feature explains."""
    return sum_of_squares(g) / F.col(w)


def first_scores(moments: DataFrame, keys: Sequence[str] = ("dataset_id",)) -> DataFrame:
    """Univariate score of every feature with ``v > 0``."""
    return moments.where(F.col("v") > 0).select(
        *keys, "feature_id", score_expr("e", "v").alias("score")
    )


def feature_statistics(
    rows: DataFrame, keys: Sequence[str] = ("dataset_id",), encoding: str = "centered"
):
    """Response table and feature moments for labelled rows, in one data pass.

    Returns ``(responses, moments)``. The response table is small (one row per
    class) and is broadcast after a size check.
    """
    responses = broadcast_if_small(response_table(rows, keys, encoding))
    moments = feature_moments(class_feature_sums(rows, keys), responses, keys)
    return responses, moments
