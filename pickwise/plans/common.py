"""Inputs shared by the jobs: current labelled instances and data set metadata."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pickwise.operators.instances import current_labelled, latest_versions
from pickwise.session import load_table


def instances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "instances")


def datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The data set catalogue (a few dozen rows; broadcast where joined)."""
    return load_table(spark, tables_dir, "datasets")


def labelled(
    spark: SparkSession, tables_dir: str, columns: Sequence[str] = ("dataset_id", "label", "features")
) -> DataFrame:
    """Current labelled instances: latest version per row id, label trimmed,
    unlabelled rows left out, zero cells dropped."""
    return current_labelled(instances(spark, tables_dir), columns)


def current(
    spark: SparkSession, tables_dir: str, columns: Sequence[str] = ("dataset_id", "label", "features")
) -> DataFrame:
    """Latest version per row id, labelled or not."""
    return latest_versions(instances(spark, tables_dir), columns)
