"""Index lists: space-separated ids of the features equal to 1, with labels in a
paired file.

Line i of a stem's index file belongs with line i of the same stem's label
file. Stems whose two files differ in line count are rejected whole. Pairing
is an equi-join on ``(file_stem, line_no)``, which Spark runs as a co-partitioned
sort-merge (or hash) join: both sides shuffle on the same keys, and no key is
hot because the line number is part of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def _trim(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_index_line(line: Column, width: Column) -> Column:
    """``struct(ids, reason)``: distinct ascending ids, or the reason the line fails
    (``bad_token`` if a token is not a decimal integer, else ``id_out_of_range``)."""
    tokens = F.filter(F.split(_trim(line), r"\s+"), lambda t: t != F.lit(""))
    nums = F.transform(tokens, lambda t: t.try_cast("decimal(38,0)"))
    bad_token = F.exists(tokens, lambda t: ~t.rlike(INTEGER_PATTERN))
    out_of_range = F.exists(nums, lambda i: i.isNull() | (i < 1) | (i > width))
    reason = F.when(bad_token, F.lit("bad_token")).when(out_of_range, F.lit("id_out_of_range"))
    ids = F.array_sort(F.array_distinct(F.transform(tokens, lambda t: t.try_cast("int"))))
    return F.struct(ids.alias("ids"), reason.alias("reason"))


def with_width(lines: DataFrame, datasets: DataFrame) -> DataFrame:
    return lines.join(
        F.broadcast(datasets.select("dataset_id", "width", "positive_label")), "dataset_id"
    )


def parse_index_lines(lines: DataFrame, datasets: DataFrame) -> DataFrame:
    """Every index line with ``ids`` and ``reason`` (null when valid)."""
    df = with_width(lines, datasets).withColumn(
        "_p", parse_index_line(F.col("line"), F.col("width"))
    )
    return df.select(
        *[c for c in df.columns if c != "_p"], F.col("_p.ids").alias("ids"), F.col("_p.reason").alias("reason")
    )


def line_counts(index_lines: DataFrame, label_lines: DataFrame) -> DataFrame:
    """Per stem: index and label line counts (0 when a file is missing)."""
    idx = index_lines.groupBy("file_stem").agg(
        F.first("dataset_id").alias("_d1"), F.count(F.lit(1)).alias("n_index_lines")
    )
    lab = label_lines.groupBy("file_stem").agg(
        F.first("dataset_id").alias("_d2"), F.count(F.lit(1)).alias("n_label_lines")
    )
    return idx.join(lab, "file_stem", "full_outer").select(
        F.coalesce("_d1", "_d2").alias("dataset_id"),
        "file_stem",
        F.coalesce("n_index_lines", F.lit(0)).cast("bigint").alias("n_index_lines"),
        F.coalesce("n_label_lines", F.lit(0)).cast("bigint").alias("n_label_lines"),
    )


def misaligned_stems(index_lines: DataFrame, label_lines: DataFrame) -> DataFrame:
    """Stems whose index and label files differ in line count."""
    return line_counts(index_lines, label_lines).where(
        F.col("n_index_lines") != F.col("n_label_lines")
    )


def attach_labels(index_lines: DataFrame, label_lines: DataFrame) -> DataFrame:
    """Pair line i of each accepted stem's index file with line i of its label
    file: ``(dataset_id, file_stem, line_no, line, label)``, label trimmed."""
    bad = misaligned_stems(index_lines, label_lines).select("file_stem")
    idx = index_lines.join(bad, "file_stem", "left_anti")
    lab = label_lines.select("file_stem", "line_no", _trim(F.col("line")).alias("label"))
    return idx.join(lab, ["file_stem", "line_no"]).select(
        "dataset_id", "file_stem", "line_no", "line", "label"
    )


def convert(index_lines: DataFrame, label_lines: DataFrame, datasets: DataFrame) -> DataFrame:
    """Binary labelled sparse rows of every valid line of every accepted stem."""
    paired = parse_index_lines(attach_labels(index_lines, label_lines), datasets)
    return paired.where(F.col("reason").isNull()).select(
        "dataset_id",
        "file_stem",
        "line_no",
        F.when(F.col("label") == F.col("positive_label"), 1).otherwise(0).cast("int").alias("label"),
        F.transform(
            "ids", lambda i: F.struct(i.alias("feature_id"), F.lit(1.0).alias("value"))
        ).alias("features"),
    )


def invalid_index_lines(index_lines: DataFrame, label_lines: DataFrame, datasets: DataFrame) -> DataFrame:
    """Quarantine: every index line of a rejected stem (``label_count``) and every
    invalid line of an accepted stem (``bad_token`` / ``id_out_of_range``)."""
    bad = misaligned_stems(index_lines, label_lines).select("file_stem")
    rejected = index_lines.join(bad, "file_stem", "left_semi").select(
        "dataset_id", "file_stem", "line_no", F.lit("label_count").alias("reason")
    )
    accepted = parse_index_lines(index_lines.join(bad, "file_stem", "left_anti"), datasets)
    invalid = accepted.where(F.col("reason").isNotNull()).select(
        "dataset_id", "file_stem", "line_no", "reason"
    )
    return rejected.unionByName(invalid)


def read_files(spark, index_path: str, label_path: str, width: int, positive_label: str = "1", dataset_id: int = 1):
    """Read an index-list file and its label file (paired by line number) into
    binary labelled rows; unequal line counts give no rows for the pair."""
    from pickwise.sources.libsvm import read_text_lines

    def numbered(path):
        return read_text_lines(spark, path).select(
            F.lit(dataset_id).alias("dataset_id"), F.lit("pair").alias("file_stem"), "line_no", "line"
        )

    meta = spark.createDataFrame(
        [(dataset_id, int(width), positive_label)], "dataset_id int, width int, positive_label string"
    )
    return convert(numbered(index_path), numbered(label_path), meta)
