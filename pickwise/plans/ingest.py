"""Ingestion and conversion jobs over the raw line tables.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame. Jobs that
persist results write under :func:`pickwise.session.output_dir` and return the
rows they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.plans.common import current, datasets
from pickwise.session import load_lines, load_table, output_dir
from pickwise.sources import dense, index_lists, libsvm


def _lines(spark, tables_dir, name):
    return load_lines(spark, tables_dir, name)


# -- sparse text ---------------------------------------------------------------


def validate_libsvm_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every invalid sparse text line with the first reason it fails."""
    return libsvm.invalid_lines(_lines(spark, tables_dir, "libsvm_lines"), datasets(spark, tables_dir))


def read_libsvm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid sparse lines read without a declared width, with each data set's
    inferred width (its largest id)."""
    return libsvm.read_with_inferred_width(_lines(spark, tables_dir, "libsvm_lines"))


def ingest_libsvm_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse sparse lines with the declared widths, write valid rows as a table
    and invalid lines to a quarantine table; return the valid rows."""
    lines = _lines(spark, tables_dir, "libsvm_lines")
    parsed = libsvm.parse_lines(lines, datasets(spark, tables_dir)).persist()
    try:
        target = output_dir(spark, "ingest_libsvm_lines")
        (
            parsed.where(F.col("reason").isNull())
            .select("dataset_id", "file_name", "line_no", "label", "features")
            .write.mode("overwrite")
            .parquet(f"{target}/rows")
        )
        (
            parsed.where(F.col("reason").isNotNull())
            .select("dataset_id", "file_name", "line_no", "reason")
            .write.mode("overwrite")
            .parquet(f"{target}/quarantine")
        )
    finally:
        parsed.unpersist()
    return spark.read.parquet(f"{target}/rows")


def write_libsvm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write current labelled instances as sparse text, one folder per data set.

    Reading the folders back with the ingestion rules gives the same label and
    non-zero cells per row.
    """
    from pickwise.plans.common import labelled

    rows = libsvm.to_lines(labelled(spark, tables_dir)).select("dataset_id", "row_id", "line")
    target = output_dir(spark, "write_libsvm")
    rows.write.mode("overwrite").parquet(f"{target}/index")
    written = spark.read.parquet(f"{target}/index")
    libsvm.write_text_per_dataset(written, f"{target}/text")
    return written


# -- dense records -------------------------------------------------------------


def _records(spark, tables_dir):
    return dense.valid_records(_lines(spark, tables_dir, "dense_lines"), datasets(spark, tables_dir))


def read_dense_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid dense records as value arrays (null = missing) with the label word."""
    return _records(spark, tables_dir).select(
        "dataset_id", "file_name", "line_no", "label_word", "values"
    )


def map_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label word of each valid record and its binary class."""
    return _records(spark, tables_dir).select(
        "dataset_id",
        "file_name",
        "line_no",
        "label_word",
        dense.binary_label(F.col("label_word"), F.col("positive_label")).alias("label"),
    )


def binarize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leading measurement columns thresholded to 0/1, the rest passed through."""
    return _records(spark, tables_dir).select(
        "dataset_id",
        "file_name",
        "line_no",
        dense.binarize(F.col("values"), F.col("thresholds")).alias("values"),
    )


def to_sparse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense values turned into sparse cells by position, zeros and missing dropped."""
    return _records(spark, tables_dir).select(
        "dataset_id", "file_name", "line_no", dense.to_sparse_cells(F.col("values")).alias("features")
    )


def column_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dense data set and thresholded column: maximum and missing count."""
    return dense.column_maxima(_records(spark, tables_dir))


def _convert_dense(spark, tables_dir, name, converter):
    parsed = dense.parse_records(_lines(spark, tables_dir, "dense_lines"), datasets(spark, tables_dir))
    parsed = parsed.persist()
    target = output_dir(spark, name)
    try:
        converter(parsed.where(F.col("reason").isNull())).write.mode("overwrite").parquet(
            f"{target}/rows"
        )
        parsed.where(F.col("reason").isNotNull()).select(
            "dataset_id", "file_name", "line_no", "reason"
        ).write.mode("overwrite").parquet(f"{target}/quarantine")
    finally:
        parsed.unpersist()
    rows = spark.read.parquet(f"{target}/rows")
    libsvm.write_text_per_dataset(libsvm.to_lines(rows), f"{target}/text")
    return rows


def convert_dense_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binary-mode conversion of dense records to sparse rows, written as sparse
    text per data set, invalid records quarantined."""
    return _convert_dense(spark, tables_dir, "convert_dense_records", dense.convert_binary)


def convert_dense_records_plain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain-mode conversion keeping the values and the label word."""
    return _convert_dense(spark, tables_dir, "convert_dense_records_plain", dense.convert_plain)


# -- index lists -----------------------------------------------------------------


def read_index_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid index lines as distinct ascending id arrays."""
    parsed = index_lists.parse_index_lines(
        _lines(spark, tables_dir, "index_lines"), datasets(spark, tables_dir)
    )
    return parsed.where(F.col("reason").isNull()).select("dataset_id", "file_stem", "line_no", "ids")


def attach_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index lines paired with their label lines by position within the stem."""
    return index_lists.attach_labels(
        _lines(spark, tables_dir, "index_lines"), _lines(spark, tables_dir, "label_lines")
    )


def check_label_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stems whose index and label files differ in line count."""
    return index_lists.misaligned_stems(
        _lines(spark, tables_dir, "index_lines"), _lines(spark, tables_dir, "label_lines")
    )


def convert_index_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index lists joined with their labels into binary sparse rows; rejected
    stems reported, invalid lines quarantined, rows written as sparse text."""
    idx = _lines(spark, tables_dir, "index_lines")
    lab = _lines(spark, tables_dir, "label_lines")
    meta = datasets(spark, tables_dir)
    target = output_dir(spark, "convert_index_lists")
    index_lists.convert(idx, lab, meta).write.mode("overwrite").parquet(f"{target}/rows")
    index_lists.misaligned_stems(idx, lab).write.mode("overwrite").parquet(f"{target}/rejected_stems")
    index_lists.invalid_index_lines(idx, lab, meta).write.mode("overwrite").parquet(
        f"{target}/quarantine"
    )
    rows = spark.read.parquet(f"{target}/rows")
    libsvm.write_text_per_dataset(libsvm.to_lines(rows), f"{target}/text")
    return rows


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected raw lines per data set, format and reason, across all formats."""
    meta = datasets(spark, tables_dir)
    sparse_bad = libsvm.invalid_lines(_lines(spark, tables_dir, "libsvm_lines"), meta).select(
        "dataset_id", F.lit("libsvm").alias("format"), "reason"
    )
    dense_bad = (
        dense.parse_records(_lines(spark, tables_dir, "dense_lines"), meta)
        .where(F.col("reason").isNotNull())
        .select("dataset_id", F.lit("dense").alias("format"), "reason")
    )
    index_bad = index_lists.invalid_index_lines(
        _lines(spark, tables_dir, "index_lines"), _lines(spark, tables_dir, "label_lines"), meta
    ).select("dataset_id", F.lit("index").alias("format"), "reason")
    return (
        sparse_bad.unionByName(dense_bad)
        .unionByName(index_bad)
        .groupBy("dataset_id", "format", "reason")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )


def to_dense(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current instances of narrow dense data sets as full value arrays."""
    from pickwise.operators.projection import densify

    rows = current(spark, tables_dir, ("dataset_id", "features"))
    meta = datasets(spark, tables_dir).where(F.col("kind") == "dense_real")
    return densify(rows, meta)


# -- reference SQL (DuckDB, over views named after the tables) -----------------------------

CHECK_LABEL_ALIGNMENT_SQL = """
WITH i AS (SELECT file_stem, any_value(dataset_id) AS d, count(*) AS n FROM index_lines GROUP BY file_stem),
     l AS (SELECT file_stem, any_value(dataset_id) AS d, count(*) AS n FROM label_lines GROUP BY file_stem)
SELECT coalesce(i.d, l.d) AS dataset_id, coalesce(i.file_stem, l.file_stem) AS file_stem,
       coalesce(i.n, 0)::BIGINT AS n_index_lines, coalesce(l.n, 0)::BIGINT AS n_label_lines
FROM i FULL OUTER JOIN l ON i.file_stem = l.file_stem
WHERE coalesce(i.n, 0) <> coalesce(l.n, 0)
"""

ATTACH_LABELS_SQL = """
WITH i AS (SELECT file_stem, count(*) AS n FROM index_lines GROUP BY file_stem),
     l AS (SELECT file_stem, count(*) AS n FROM label_lines GROUP BY file_stem),
     ok AS (SELECT i.file_stem FROM i JOIN l ON i.file_stem = l.file_stem WHERE i.n = l.n)
SELECT x.dataset_id, x.file_stem, x.line_no, x.line, trim(y.line) AS label
FROM index_lines x JOIN label_lines y ON x.file_stem = y.file_stem AND x.line_no = y.line_no
WHERE x.file_stem IN (SELECT file_stem FROM ok)
"""
