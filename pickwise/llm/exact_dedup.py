"""Exact duplicates: texts that are equal after lower-casing A-Z.

Rows are grouped by a 128-bit hash of the text together with the text itself, so
equal hashes of different texts never merge. Each map task first reduces its own
copies to one row per text; a text that a third of all rows share therefore
crosses the network once per task and not once per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.llm.texts import ascii_lower, id_and_text
from pickwise.session import load_table


def mark_copies(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: which copy of its text stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``. The largest
    ``doc_id`` of equal texts stays. A null text equals the empty one. Rows that
    repeat one ``doc_id`` with one text are one document and carry the same
    marks; a row without ``doc_id`` stays only if its whole group has none.
    An empty table gives an empty result; other columns are ignored.
    """
    texts = id_and_text(docs).select("doc_id", ascii_lower(F.col("text")).alias("norm"))
    # Neither digest is ever null; saying so keeps Spark from working them out once more to check.
    hashed = texts.select(
        "doc_id",
        "norm",
        F.coalesce(F.md5("norm"), F.lit("")).alias("content_hash"),
        F.coalesce(F.sha2("norm", 256), F.lit("")).alias("text_sha256"),
    )
    # The text is part of the grouping key: this is the byte comparison.
    groups = (
        hashed.groupBy("content_hash", "text_sha256", "norm")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .drop("norm")
    )
    # Two independent digests tie each row to its group without moving its text again.
    return hashed.drop("norm").join(groups, ["content_hash", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def keep_last_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns.

    Exactly one row of every group of equal texts, that with the largest
    ``doc_id``, even where whole rows repeat.
    """
    others = [c for c in docs.columns if c != "doc_id"]
    norm = ascii_lower(F.coalesce(F.col("text"), F.lit("")))
    rows = docs.select(norm.alias("__norm"), F.struct("doc_id", *others).alias("__row"))
    last = rows.groupBy(F.md5("__norm").alias("__hash"), "__norm").agg(F.max("__row").alias("__row"))
    return last.select("__row.*").select(*docs.columns)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mark the exact copies among all documents (see :func:`mark_copies`)."""
    return mark_copies(load_table(spark, tables_dir, "documents"))


EXACT_COPIES_SQL = """
WITH t AS (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS norm
  FROM documents
), g AS (SELECT norm, max(doc_id) AS keep_id, count(*) AS group_size FROM t GROUP BY norm)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(norm) AS text_sha256
FROM t JOIN g USING (norm)
"""
