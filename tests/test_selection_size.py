"""Cross-validated selection sizes, thresholds and repeated content, against plain versions."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fixtures import rows_frame
from pickwise.operators import cross_validation, duplicates, thresholds
from pickwise.plans import quality
from pickwise.plans.common import labelled
from pickwise.sources import dense


def matrix_of(rows):
    """Features as a dense matrix, and the centered class response."""
    ids = sorted({c["feature_id"] for r in rows for c in r["features"]})
    x = np.zeros((len(rows), len(ids)))
    for n, r in enumerate(rows):
        for c in r["features"]:
            x[n, ids.index(c["feature_id"])] = c["value"]
    labels = sorted({r["label"] for r in rows})
    sizes = np.array([sum(r["label"] == c for r in rows) for c in labels])
    y = np.tile(-np.sqrt(sizes) / len(rows), (len(rows), 1))
    for n, r in enumerate(rows):
        c = labels.index(r["label"])
        y[n, c] += 1 / math.sqrt(sizes[c])
    return ids, x, y


def greedy(x, y, k):
    """Columns picked one after another, each by what it adds to a least-squares fit."""
    chosen, basis = [], np.zeros((len(x), 0))
    for _ in range(k):
        rest = x - basis @ (basis.T @ x)
        left, whole = (rest**2).sum(0), (x**2).sum(0)
        scores = np.where(left > 1e-9 * whole, ((rest.T @ y) ** 2).sum(1) / np.where(left > 0, left, 1), -1)
        best = int(np.round(scores, 12).argmax())
        if scores[best] < 0:
            break
        chosen.append(best)
        basis = np.linalg.qr(x[:, chosen])[0]
    return chosen


def errors_by_size(rows, k):
    _, x, y = matrix_of(rows)
    fold = np.array([int(hashlib.md5(f"11:{r['row_id']}".encode()).hexdigest()[:8], 16) % 5 for r in rows])
    total = np.zeros(k + 1)
    for h in range(5):
        train, test = fold != h, fold == h
        picks = greedy(x[train], y[train], k)
        for t in range(k + 1):
            s = picks[:t]
            fit = np.linalg.lstsq(x[train][:, s], y[train], rcond=None)[0] if s else np.zeros((0, y.shape[1]))
            total[t] += ((y[test] - x[test][:, s] @ fit) ** 2).sum()
    return total / (y.shape[1] - 1)


def test_held_out_errors_equal_a_plain_computation(spark, small_tables):
    rows = labelled(spark, small_tables)
    sizes = rows.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("label").alias("c")).where("c > 1")
    some = [r["dataset_id"] for r in sizes.orderBy("n").limit(4).collect()]
    rows = rows.where(F.col("dataset_id").isin(some)).persist()
    errors, picks = cross_validation.cross_validate(rows, k=6)
    got = defaultdict(dict)
    for r in errors.collect():
        got[r["dataset_id"]][r["t"]] = (r["error"], r["is_best"])
    assert sorted(got) == sorted(some)
    by_set = defaultdict(list)
    for r in rows.collect():
        by_set[r["dataset_id"]].append(r)
    for d, found in got.items():
        want = errors_by_size(by_set[d], 6)
        assert [found[t][0] for t in range(7)] == pytest.approx(want.tolist(), abs=1e-7)
        assert [t for t in range(7) if found[t][1]] == [int(np.round([found[t][0] for t in range(7)], 9).argmin())]
    steps = picks.groupBy("dataset_id", "held_out").agg(F.max("step").alias("last"), F.count(F.lit(1)).alias("n")).collect()
    assert all(r["last"] == r["n"] for r in steps)


def test_one_class_has_no_errors(spark):
    errors, _ = cross_validation.cross_validate(rows_frame(spark, [("a", {1: 1.0}), ("a", {2: 1.0})]), k=2)
    assert errors.collect() == []


def test_thresholds_equal_a_search_over_all_values(spark, small_tables):
    from pickwise.plans.common import datasets
    from pickwise.session import load_lines

    records = dense.valid_records(load_lines(spark, small_tables, "dense_lines"), datasets(spark, small_tables)).collect()
    columns = defaultdict(list)
    for r in records:
        for c in range(3):
            declared = r["thresholds"][c] if r["thresholds"] and c < len(r["thresholds"]) else None
            columns[r["dataset_id"], c + 1].append((r["values"][c], r["label_word"] == r["positive_label"], declared))

    def score(rows, t):
        m = [y for v, y, _ in rows if v is not None and v > t]
        if not m:
            return None
        total = 0.0
        for c in (True, False):
            n_c = sum(y == c for _, y, _ in rows)
            total += (sum(y == c for y in m) / math.sqrt(n_c) - len(m) * math.sqrt(n_c) / len(rows)) ** 2
        return total / len(m)

    got = {(r["dataset_id"], r["column_index"]): r for r in quality.choose_thresholds(spark, small_tables).collect()}
    want = {}
    for key, rows in columns.items():
        if len({y for _, y, _ in rows}) < 2:
            continue
        scores = {t: s for t in {v for v, _, _ in rows if v is not None} if (s := score(rows, t)) is not None}
        if scores:
            want[key] = min(scores, key=lambda t: (-round(scores[t], 12), t)), scores, rows
    assert set(got) == set(want) and got
    for key, (t, scores, rows) in want.items():
        found = got[key]
        assert found["threshold"] == t and found["score"] == pytest.approx(scores[t])
        assert found["n_above"] == sum(v is not None and v > t for v, _, _ in rows)
        declared = rows[0][2]
        expected = None if declared is None else score(rows, declared)
        assert (found["declared_score"] is None) == (expected is None)
        assert expected is None or found["declared_score"] == pytest.approx(expected)


def test_copies_of_features(spark):
    lines = [("a", {1: 1.0, 2: 1.0, 4: 2.0, 7: 3.0}), ("b", {1: 2.0, 2: 2.0, 4: 1.0, 9: 1.0}), ("b", {3: 1.0, 7: 3.0, 8: 1.0}), ("a", {})]
    found = duplicates.duplicate_features(rows_frame(spark, lines)).collect()
    assert sorted((r["feature_id"], r["copy_of"], r["n_nonzero"]) for r in found) == [(2, 1, 2), (8, 3, 1)]
    assert duplicates.duplicate_features(rows_frame(spark, lines[3:])).collect() == []


@pytest.mark.parametrize("hot_rows", [1, 3, 100])
def test_conflicts_do_not_depend_on_what_counts_as_frequent(spark, hot_rows):
    lines = [("a", {}), ("b", {}), ("a", {}), ("a", {1: 1.0}), ("b", {1: 1.0}), ("b", {2: 1.0}), ("b", {2: 1.0}), ("a", {1: 2.0})]
    found = duplicates.label_conflicts(rows_frame(spark, lines), hot_rows=hot_rows).collect()
    assert sorted((r["row_id"], r["n_alike"], r["n_same_label"]) for r in found) == [(1, 3, 2), (2, 3, 1), (3, 3, 2), (4, 2, 1), (5, 2, 1)]
