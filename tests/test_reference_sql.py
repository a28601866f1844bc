"""Jobs compared with their reference SQL, run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from helpers import assert_same_rows, duck_result
from pickwise.plans import evaluation, ingest, quality, statistics

TABLES = ["instances", "datasets", "feature_catalog", "index_lines", "label_lines", "scored_rows"]

CASES = [
    (statistics.class_counts, statistics.CLASS_COUNTS_SQL, ["dataset_id", "label"]),
    (statistics.response_values, statistics.RESPONSE_VALUES_SQL, ["dataset_id", "label"]),
    (statistics.feature_class_sums, statistics.FEATURE_CLASS_SUMS_SQL, ["dataset_id", "label", "feature_id"]),
    (statistics.feature_sum_squares, statistics.FEATURE_SUM_SQUARES_SQL, ["dataset_id", "feature_id"]),
    (
        statistics.feature_response_products,
        statistics.FEATURE_RESPONSE_PRODUCTS_SQL,
        ["dataset_id", "label", "feature_id"],
    ),
    (statistics.score_features, statistics.SCORE_FEATURES_SQL, ["dataset_id", "feature_id"]),
    (statistics.best_feature, statistics.BEST_FEATURE_SQL, ["dataset_id"]),
    (statistics.top_univariate_features, statistics.TOP_UNIVARIATE_FEATURES_SQL, ["dataset_id", "rank"]),
    (statistics.never_occurring_features, statistics.NEVER_OCCURRING_FEATURES_SQL, ["dataset_id", "feature_id"]),
    (statistics.dataset_summary, statistics.DATASET_SUMMARY_SQL, ["dataset_id", "label"]),
    (ingest.check_label_alignment, ingest.CHECK_LABEL_ALIGNMENT_SQL, ["file_stem"]),
    (ingest.attach_labels, ingest.ATTACH_LABELS_SQL, ["file_stem", "line_no"]),
    (evaluation.random_split, evaluation.RANDOM_SPLIT_SQL, ["row_id"]),
    (evaluation.svm_test_share, evaluation.SVM_TEST_SHARE_SQL, ["dataset_id"]),
    (evaluation.accuracy, evaluation.ACCURACY_SQL, ["run_id"]),
    (evaluation.class_metrics, evaluation.CLASS_METRICS_SQL, ["run_id", "class"]),
    (quality.duplicate_features, quality.DUPLICATE_FEATURES_SQL, ["dataset_id", "feature_id"]),
    (quality.label_conflicts, quality.LABEL_CONFLICTS_SQL, ["row_id"]),
    (evaluation.area_under_roc, evaluation.AREA_UNDER_ROC_SQL, ["run_id"]),
    (evaluation.area_under_pr, evaluation.AREA_UNDER_PR_SQL, ["run_id"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, small_tables, job, sql, keys):
    got = job(spark, small_tables).toPandas()
    want = duck_result(small_tables, sql, TABLES)
    assert_same_rows(got, want, keys)
