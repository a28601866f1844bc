"""Incrementally maintained tables equal a full recomputation; merges are idempotent."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import functions as F

from pickwise.operators import stats
from pickwise.operators.instances import INSTANCE_COLUMNS, latest_versions
from pickwise.plans import incremental
from pickwise.plans.common import instances, labelled
from pickwise.session import scratch_dir
from pickwise.streaming import jobs


def test_upsert_equals_latest_versions(spark, small_tables):
    merged = {r["row_id"]: r.asDict() for r in incremental.upsert_instances(spark, small_tables).collect()}
    cols = [c for c in INSTANCE_COLUMNS if c != "row_id"]
    want = {
        r["row_id"]: r.asDict()
        for r in latest_versions(instances(spark, small_tables), cols, count_versions=True).collect()
    }
    assert merged == want


def test_rows_delivered_once_stay_where_they_are_read(spark):
    cells = [(1, 2.0)]
    times = [datetime(2026, 1, 1), datetime(2026, 1, 2), None]
    rows = [(i, "a", cells, times[0]) for i in range(100)] + [(7, "b", cells, times[1]), (7, "b", cells, times[1]), (200, "c", cells, times[2])]
    schema = "row_id long, label string, features array<struct<feature_id:int,value:double>>, loaded_at timestamp"
    read = spark.createDataFrame(rows, schema).repartition(4).withColumn("dataset_id", F.spark_partition_id())
    found = latest_versions(read, count_versions=True).withColumn("part", F.spark_partition_id()).collect()
    assert sorted(r["row_id"] for r in found) == [*range(100), 200]
    assert all(r["part"] == r["dataset_id"] for r in found if r["row_id"] not in (7, 200))
    other = {r["row_id"]: (r["label"], r["n_versions"]) for r in found if r["row_id"] in (6, 7, 200)}
    # A version without a time is not the latest one.
    assert other == {6: ("a", 1), 7: ("b", 2), 200: (None, 0)}


def test_merge_in_any_order_and_twice(spark, small_tables):
    inst = instances(spark, small_tables)
    parts = [inst.where(F.pmod(F.xxhash64("row_id", "loaded_at"), F.lit(3)) == k) for k in range(3)]
    a = scratch_dir(spark, "merge-a")
    b = scratch_dir(spark, "merge-b")
    for p in parts:
        incremental.merge_instances(p, a)
    for p in reversed(parts + parts[:1]):
        incremental.merge_instances(p, b)

    def table(path):
        return sorted(tuple(str(x) for x in r) for r in incremental.current_table(spark, path).collect())

    assert table(a) == table(b)


def test_statistics_equal_full_recomputation(spark, small_tables):
    got = {
        (r["dataset_id"], r["label"], r["feature_id"]): r
        for r in incremental.merge_feature_statistics(spark, small_tables).collect()
    }
    rows = labelled(spark, small_tables)
    sums = {(r["dataset_id"], r["label"], r["feature_id"]): r["value_sum"] for r in stats.class_feature_sums(rows).collect()}
    sq = {}
    for r in stats.class_feature_sums(rows).collect():
        sq[(r["dataset_id"], r["feature_id"])] = sq.get((r["dataset_id"], r["feature_id"]), 0.0) + r["sum_sq"]
    sizes = {(r["dataset_id"], r["label"]): r["n_class"] for r in stats.class_sizes(rows).collect()}
    expected = {}
    for (d, lab), n in sizes.items():
        for (d2, f), s in sq.items():
            if d2 == d:
                expected[(d, lab, f)] = (n, sums.get((d, lab, f), 0.0), s)
    assert set(got) == set(expected)
    for k, (n, vs, s) in expected.items():
        r = got[k]
        assert r["n_class"] == n
        assert math.isclose(r["value_sum"], vs, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(r["sum_sq"], s, rel_tol=1e-9)


def test_corrections_and_single_classes(spark):
    schema = (
        "row_id string, dataset_id int, label string, features array<struct<feature_id:int,value:double>>, "
        "observed_at timestamp, loaded_at timestamp, source_file string"
    )

    def version(row_id, dataset_id, label, day, cells=((1, 2.0),)):
        return row_id, dataset_id, label, list(cells), None, datetime(2024, 1, day), "made up"

    table, sums = scratch_dir(spark, "table"), scratch_dir(spark, "sums")
    first = spark.createDataFrame([version("a", 1, "x", 1), version("b", 1, "y", 1), version("c", 2, "only", 1)], schema)
    incremental.merge_batch(first, table, sums)
    assert {r["dataset_id"] for r in incremental.scores_from_totals(incremental.totals(spark, sums)).collect()} == {1, 2}
    # The only row of its bucket loses its label; the batch comes twice.
    correction = spark.createDataFrame([version("a", 1, None, 2)], schema)
    for _ in range(2):
        incremental.merge_batch(correction, table, sums)
    assert sorted(tuple(r) for r in jobs.class_counts(spark, sums).collect()) == [(1, "y", 1), (2, "only", 1)]
    assert {r["row_id"]: r["n_versions"] for r in incremental.current_table(spark, table).collect()} == {"a": 2, "b": 1, "c": 1}
    assert spark.read.parquet(table).count() == 4


def test_a_batch_adds_one_file_per_bucket(spark, small_tables):
    table = scratch_dir(spark, "files")
    batch = instances(spark, small_tables).repartition(8)
    buckets = incremental.merge_instances(batch, table)
    assert len(spark.read.parquet(table).inputFiles()) == len(buckets)
