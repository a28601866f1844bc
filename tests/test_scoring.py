"""Linear scores, class predictions and streamed scores against plain versions."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fixtures import rows_frame
from pickwise.operators import scoring
from pickwise.plans import evaluation
from pickwise.plans.common import datasets, labelled
from pickwise.streaming import jobs


@pytest.mark.parametrize("slice_weights", [1000, 3])
def test_scores_do_not_depend_on_the_slices(spark, slice_weights):
    rows = rows_frame(spark, [("a", {1: 2.0, 3: 1.0}), ("b", {}), ("a", {2: 5.0, 9: 1.0})])
    other = rows_frame(spark, [("a", {1: 1.0})], dataset_id=2)
    weights = spark.createDataFrame(
        [(1, 1, [0.5, -1.0]), (1, 2, [2.0, 0.0]), (1, 3, [1.0, 1.0]), (2, 1, [7.0, 0.0])],
        "dataset_id int, feature_id int, weights array<double>",
    )
    scored = scoring.add_scores(rows.union(other), scoring.weight_slices(weights, slice_weights), 2).collect()
    assert sorted(r["scores"] for r in scored) == [[0.0, 0.0], [2.0, -1.0], [7.0, 0.0], [10.0, 0.0]]


def test_predictions_by_class_means(spark, small_tables):
    positive = {r["dataset_id"]: r["positive_label"] for r in datasets(spark, small_tables).collect()}
    sets = defaultdict(list)
    for r in labelled(spark, small_tables).select("row_id", "dataset_id", "label", "features").collect():
        sets[r["dataset_id"]].append(r)
    want = {}
    for d, rows in sets.items():
        labels = sorted({r["label"] for r in rows})
        sums, sizes, test = defaultdict(lambda: defaultdict(float)), defaultdict(int), []
        for r in rows:
            y = int(r["label"] == positive[d]) if positive[d] is not None else labels.index(r["label"])
            if int(hashlib.md5(f"11:{r['row_id']}".encode()).hexdigest()[:8], 16) < 0.7 * 2**32:
                sizes[y] += 1
                for c in r["features"]:
                    sums[y][c["feature_id"]] += c["value"]
            else:
                test.append((r, y))
        for r, y in test:
            scores = {c: sum(x["value"] * sums[c][x["feature_id"]] / n for x in r["features"]) for c, n in sizes.items()}
            want[r["row_id"]] = (y, {c for c in scores if scores[c] > max(scores.values()) - 1e-9})
    got = evaluation.predict_class(spark, small_tables).collect()
    assert {r["row_id"] for r in got} == set(want)
    assert all(r["label"] == want[r["row_id"]][0] and r["prediction"] in want[r["row_id"]][1] for r in got)


def test_a_restarted_stream_keeps_its_weights(spark, tmp_path):
    meta = spark.createDataFrame([(1, 9), (2, 9)], "dataset_id int, width int")
    schema = "dataset_id int, file_name string, line_no long, line string"

    def model(weight):
        return lambda: spark.createDataFrame([(1, [(2, weight)])], "dataset_id int, weights array<struct<feature_id:int,weight:double>>")

    for part, weight in ((0, 0.5), (1, 100.0)):
        lines = [(1, "f", 10 * part + 1, "1 2:4 3:1"), (1, "f", 10 * part + 2, "0"), (1, "f", 10 * part + 3, "1 2:x"), (2, "g", part, "1 2:1")]
        spark.createDataFrame(lines, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        stream = spark.readStream.schema(schema).parquet(f"{tmp_path}/in")
        paths = [f"{tmp_path}/{p}" for p in ("model", "out", "bad", "progress")]
        jobs.score_lines(stream, meta, model(weight), *paths).awaitTermination()
    found = jobs.read_batches(spark, f"{tmp_path}/out")
    assert sorted((r["line_no"], r["margin"]) for r in found.collect()) == [(1, 2.0), (2, 0.0), (11, 2.0), (12, 0.0)]
    assert jobs.read_batches(spark, f"{tmp_path}/bad").where(F.col("reason") == "bad_token").count() == 2
