"""Jobs that look at labelled data before features are selected.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.operators import duplicates, thresholds
from pickwise.plans.common import datasets, labelled
from pickwise.session import load_lines
from pickwise.sources import dense

ROW_COLUMNS = ("dataset_id", "label", "features")


def choose_thresholds(spark: SparkSession, tables_dir: str, measurements: int = 3) -> DataFrame:
    """For each measurement column of the dense records, the binarisation
    threshold that explains the label best, beside the declared one's score."""
    records = dense.valid_records(load_lines(spark, tables_dir, "dense_lines"), datasets(spark, tables_dir))
    columns = records.select(
        "dataset_id",
        dense.binary_label(F.col("label_word"), F.col("positive_label")).alias("y"),
        "thresholds",
        F.posexplode(F.slice("values", 1, measurements)).alias("_at", "value"),
    )
    columns = columns.select(
        "dataset_id",
        (F.col("_at") + 1).cast("int").alias("column_index"),
        "value",
        "y",
        F.get("thresholds", F.col("_at")).alias("declared"),
    )
    return thresholds.choose_thresholds(columns, ("dataset_id", "column_index"))


def duplicate_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features that equal another feature in every current labelled instance,
    so that very wide data can be narrowed before selection."""
    return duplicates.duplicate_features(labelled(spark, tables_dir, ROW_COLUMNS))


def label_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current labelled instances whose features also occur with another label,
    for a review of their labels before training."""
    return duplicates.label_conflicts(labelled(spark, tables_dir, ROW_COLUMNS))


# -- reference SQL (DuckDB, over views named after the tables) -----------------------------

CURRENT_CELLS_SQL = """
WITH cur AS (
    SELECT * FROM instances QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) = 1
), lab AS (
    SELECT row_id, dataset_id, trim(label) AS label, list_filter(features, lambda c: c.value <> 0) AS features
    FROM cur WHERE trim(label) <> ''
)
"""

DUPLICATE_FEATURES_SQL = CURRENT_CELLS_SQL + """
, cell AS (SELECT dataset_id, row_id, unnest(features) AS c FROM lab),
col AS (
    SELECT dataset_id, c.feature_id AS feature_id, count(*)::BIGINT AS n_nonzero,
           list({'r': row_id, 'v': c.value} ORDER BY row_id) AS content
    FROM cell GROUP BY ALL
)
SELECT dataset_id, feature_id, min(feature_id) OVER (PARTITION BY dataset_id, content) AS copy_of, n_nonzero
FROM col QUALIFY copy_of < feature_id
"""

LABEL_CONFLICTS_SQL = CURRENT_CELLS_SQL + """
SELECT dataset_id, row_id, label,
       count(*) OVER (PARTITION BY dataset_id, features) AS n_alike,
       count(*) OVER (PARTITION BY dataset_id, features, label) AS n_same_label
FROM lab QUALIFY n_same_label < n_alike
"""
