"""Dense comma-separated records: ``v1,v2,...,v_width,label<suffix>``.

A record is valid when it has ``width + 1`` fields and every value field,
trimmed, is either the data set's missing token (a null element) or a finite
decimal number. The last field, trimmed and with the data set's label suffix
removed when it ends with it, is the label word (case kept).

Binary mode thresholds the leading measurement columns (1.0 when strictly
above the column's threshold, 0.0 otherwise, missing included) and maps the
label word to 1 when it equals the data set's positive label exactly.

All of it is per-row column expressions after a broadcast join with the data
set catalogue (a few dozen rows): one map-only stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

DENSE_META = ("width", "positive_label", "label_suffix", "missing_token", "thresholds")


def _trim(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def with_metadata(lines: DataFrame, datasets: DataFrame) -> DataFrame:
    """Attach each line's data set parameters (broadcast lookup)."""
    meta = datasets.where(F.col("kind") == "dense_csv").select("dataset_id", *DENSE_META)
    return lines.join(F.broadcast(meta), "dataset_id")


def strip_suffix(word: Column, suffix: Column) -> Column:
    """Remove ``suffix`` from the end of ``word`` only when present."""
    has = suffix.isNotNull() & (F.length(suffix) > 0) & word.endswith(suffix)
    return F.when(has, F.substring(word, F.lit(1), F.length(word) - F.length(suffix))).otherwise(
        word
    )


def parse_records(lines: DataFrame, datasets: DataFrame) -> DataFrame:
    """Every record with its parse.

    Adds ``label_word``, ``values`` (array of width doubles, null = missing) and
    ``reason`` (``field_count``, ``bad_number`` or null), and keeps the data set
    parameters for later steps.
    """
    df = with_metadata(lines, datasets).withColumn("_fields", F.split("line", ",", -1))
    df = df.withColumn(
        "_trimmed",
        F.transform(F.slice("_fields", 1, F.greatest(F.size("_fields") - 1, F.lit(0))), _trim),
    )
    df = df.withColumn(
        "values",
        F.transform(
            "_trimmed",
            lambda t: F.when(t == F.col("missing_token"), F.lit(None).cast("double")).otherwise(
                F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
            ),
        ),
    )
    bad = F.exists(
        F.arrays_zip(F.col("_trimmed").alias("t"), F.col("values").alias("v")),
        lambda z: (z["t"] != F.coalesce(F.col("missing_token"), F.lit("\u0000")))
        & (z["v"].isNull() | F.isnan(z["v"]) | (F.abs(z["v"]) == F.lit(float("inf")))),
    )
    field_count_ok = F.size("_fields") == F.col("width") + 1
    return (
        df.withColumn(
            "reason",
            F.when(~field_count_ok, F.lit("field_count")).when(bad, F.lit("bad_number")),
        )
        .withColumn("label_word", strip_suffix(_trim(F.element_at("_fields", -1)), F.col("label_suffix")))
        .drop("_fields", "_trimmed")
    )


def valid_records(lines: DataFrame, datasets: DataFrame) -> DataFrame:
    return parse_records(lines, datasets).where(F.col("reason").isNull())


def binary_label(word: Column, positive: Column) -> Column:
    """1 when the label word equals the positive label exactly (case matters)."""
    return F.when(word == positive, 1).otherwise(0).cast("int")


def threshold_count(thresholds: Column) -> Column:
    """Number of thresholds (0 when the data set has none)."""
    return F.when(thresholds.isNull(), F.lit(0)).otherwise(F.size(thresholds))


def binarize(values: Column, thresholds: Column) -> Column:
    """Threshold the leading columns; the rest pass through (nulls included)."""
    n_thr = threshold_count(thresholds)
    return F.transform(
        values,
        lambda v, i: F.when(
            i < n_thr,
            F.when(v > F.element_at(thresholds, i + 1), F.lit(1.0)).otherwise(F.lit(0.0)),
        ).otherwise(v),
    )


def to_sparse_cells(values: Column) -> Column:
    """Cells ``(position from 1, value)`` of every non-null, non-zero element."""
    cells = F.transform(
        values, lambda v, i: F.struct((i + 1).cast("int").alias("feature_id"), v.alias("value"))
    )
    return F.filter(cells, lambda c: c["value"].isNotNull() & (c["value"] != F.lit(0.0)))


def convert_binary(records: DataFrame) -> DataFrame:
    """Binary-mode conversion of valid records: label 0/1, thresholded cells."""
    return records.select(
        "dataset_id",
        "file_name",
        "line_no",
        binary_label(F.col("label_word"), F.col("positive_label")).alias("label"),
        to_sparse_cells(binarize(F.col("values"), F.col("thresholds"))).alias("features"),
    )


def convert_plain(records: DataFrame) -> DataFrame:
    """Plain-mode conversion: original values and the label word."""
    return records.select(
        "dataset_id",
        "file_name",
        "line_no",
        F.col("label_word").alias("label"),
        to_sparse_cells(F.col("values")).alias("features"),
    )


def column_maxima(records: DataFrame) -> DataFrame:
    """Per data set and thresholded column: largest value and missing count.

    Only the leading ``len(thresholds)`` elements are exploded, and the
    aggregation is partial before the shuffle.
    """
    lead = records.select(
        "dataset_id",
        F.posexplode(F.slice("values", 1, threshold_count(F.col("thresholds")))).alias(
            "pos", "v"
        ),
    )
    return lead.groupBy("dataset_id", (F.col("pos") + 1).cast("int").alias("column_index")).agg(
        F.max("v").alias("max_value"),
        F.sum(F.when(F.col("v").isNull(), 1).otherwise(0)).cast("bigint").alias("n_missing"),
    )


def read_files(
    spark,
    path: str,
    width: int,
    missing: str = "?",
    label_suffix: str | None = ".",
    positive_label: str | None = None,
    thresholds: list[float] | None = None,
    dataset_id: int = 1,
):
    """Read headerless comma-separated files: records with ``values`` (null =
    missing), ``label_word`` and ``reason`` (null when valid), keeping the
    parameters for :func:`convert_binary` and :func:`convert_plain`."""
    from pickwise.sources.libsvm import read_text_lines

    lines = read_text_lines(spark, path).withColumn("dataset_id", F.lit(dataset_id))
    meta = spark.createDataFrame(
        [(dataset_id, "dense_csv", int(width), positive_label, label_suffix, missing, thresholds)],
        "dataset_id int, kind string, width int, positive_label string, label_suffix string, "
        "missing_token string, thresholds array<double>",
    )
    return parse_records(lines, meta)
