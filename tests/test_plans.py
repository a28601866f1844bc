"""Physical plans: parsing and statistics stay JVM-side and read only needed columns."""

from __future__ import annotations

import pytest

from pickwise.plans import evaluation, ingest, statistics

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        ingest.validate_libsvm_lines,
        ingest.read_libsvm,
        ingest.read_dense_csv,
        ingest.read_index_lists,
        ingest.quarantine_summary,
        statistics.class_counts,
        statistics.feature_class_sums,
        statistics.score_features,
        statistics.feature_gram,
        statistics.project_features,
    ],
    ids=lambda j: j.__name__,
)
def test_no_python_in_plan(spark, small_tables, job):
    text = plan_text(job(spark, small_tables))
    assert not any(node in text for node in PYTHON_NODES), text


def test_class_counts_prunes_columns(spark, small_tables):
    text = plan_text(statistics.class_counts(spark, small_tables))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line and "instances" in line]
    assert scan, text
    assert "observed_at" not in scan[0] and "source_file" not in scan[0] and "features" not in scan[0]


def test_dedup_uses_partial_aggregation(spark, small_tables):
    text = plan_text(statistics.class_counts(spark, small_tables))
    assert "partial_max_by" in text or "partial_max" in text


def test_latest_versions_are_chosen_once_for_training_and_testing(spark, small_tables):
    """Each later pass reads the stored rows, not all versions again."""
    files = evaluation.class_rows(spark, small_tables).inputFiles()
    assert files and not any("instances.parquet" in f for f in files)
