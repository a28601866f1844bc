"""Forward selection: hand-made cases and a brute-force check on real rows."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from fixtures import SELECTION_LINES, rows_frame
from pickwise.operators import selection as sel
from pickwise.operators import stats
from pickwise.plans.common import labelled


def picks(df):
    return [(r["step"], r["feature_id"], r["score"]) for r in df.orderBy("step").collect()]


def test_centered_picks_skip_the_copy(spark):
    got = picks(sel.forward_select(rows_frame(spark, SELECTION_LINES), k=5))
    assert [p[1] for p in got] == [1, 5, 4]
    for (_, _, score), want in zip(got, [5 / 12, 49 / 900, 121 / 3150]):
        assert math.isclose(score, want, rel_tol=1e-9)


def test_own_class_layout(spark):
    got = picks(sel.forward_select(rows_frame(spark, SELECTION_LINES), k=5, encoding="own_class"))
    assert [p[1] for p in got] == [5, 1, 4]
    for (_, _, score), want in zip(got, [0.543103, 0.190441, 0.136097]):
        assert math.isclose(score, want, abs_tol=1e-6)


def test_prefix_law(spark):
    rows = rows_frame(spark, SELECTION_LINES)
    two = picks(sel.forward_select(rows, k=2))
    three = picks(sel.forward_select(rows, k=3))
    assert three[:2] == two


def test_response_values(spark):
    t = {r["label"]: r for r in stats.response_table(rows_frame(spark, SELECTION_LINES)).collect()}
    assert t["0"]["n_class"] == 5 and t["1"]["n_class"] == 3
    assert math.isclose(t["0"]["on_value"], 0.167705, abs_tol=1e-6)
    assert math.isclose(t["0"]["off_value"], -0.279508, abs_tol=1e-6)
    assert math.isclose(t["1"]["on_value"], 0.360844, abs_tol=1e-6)
    assert math.isclose(t["1"]["off_value"], -0.216506, abs_tol=1e-6)


def test_balanced_classes(spark):
    lines = [("1", {1: 1.0}), ("1", {2: 1.0}), ("0", {1: 1.0}), ("0", {})]
    t = {r["label"]: r for r in stats.response_table(rows_frame(spark, lines)).collect()}
    assert [round(x, 6) for x in t["0"]["response"]] == [0.353553, -0.353553]
    assert [round(x, 6) for x in t["1"]["response"]] == [-0.353553, 0.353553]
    own = {r["label"]: r for r in stats.response_table(rows_frame(spark, lines), encoding="own_class").collect()}
    assert [round(x, 6) for x in own["0"]["response"]] == [0.353553, -0.353553]
    assert [round(x, 6) for x in own["1"]["response"]] == [0.353553, -0.353553]


def test_scaling_a_feature_keeps_its_score(spark):
    scaled = [(lab, {f: (v * 7.0 if f == 4 else v) for f, v in cells.items()}) for lab, cells in SELECTION_LINES]
    base = {r["feature_id"]: r["score"] for r in stats.first_scores(stats.feature_statistics(rows_frame(spark, SELECTION_LINES))[1]).collect()}
    other = {r["feature_id"]: r["score"] for r in stats.first_scores(stats.feature_statistics(rows_frame(spark, scaled))[1]).collect()}
    assert math.isclose(base[4], other[4], rel_tol=1e-12)


def brute_force(rows, k):
    """Greedy selection by explicit least squares (QR of the chosen columns)."""
    labels = sorted({lab for lab, _ in rows})
    if len(labels) < 2:
        return []
    fids = sorted({f for _, cells in rows for f in cells})
    idx = {f: i for i, f in enumerate(fids)}
    x = np.zeros((len(rows), len(fids)))
    for i, (_, cells) in enumerate(rows):
        for f, v in cells.items():
            x[i, idx[f]] = v
    n = len(rows)
    size = {lab: sum(1 for l2, _ in rows if l2 == lab) for lab in labels}
    off = {lab: -math.sqrt(size[lab]) / n for lab in labels}
    on = {lab: 1 / math.sqrt(size[lab]) + off[lab] for lab in labels}
    y = np.array([[on[lab] if b == lab else off[b] for b in labels] for lab, _ in rows])
    v = (x * x).sum(0)
    chosen, out = [], []
    for step in range(1, k + 1):
        r = x if not chosen else x - (q := np.linalg.qr(x[:, chosen])[0]) @ (q.T @ x)
        w = (r * r).sum(0)
        g = y.T @ r
        best = None
        for j in range(len(fids)):
            if j in chosen or not w[j] > 1e-9 * v[j]:
                continue
            s = float((g[:, j] ** 2).sum() / w[j])
            key = (round(s, 12), -fids[j])
            if best is None or key > best[0]:
                best = (key, j, s)
        if best is None:
            break
        chosen.append(best[1])
        out.append((step, fids[best[1]], best[2]))
    return out


def test_matches_brute_force_on_tables(spark, small_tables):
    rows = labelled(spark, small_tables)
    got = defaultdict(list)
    for r in sel.forward_select(rows, k=6).collect():
        got[r["dataset_id"]].append((r["step"], r["feature_id"], r["score"]))
    data = defaultdict(list)
    for r in rows.collect():
        data[r["dataset_id"]].append((r["label"], {c["feature_id"]: c["value"] for c in r["features"]}))
    for ds, ds_rows in data.items():
        want = brute_force(ds_rows, 6)
        have = sorted(got.get(ds, []))
        assert [(s, f) for s, f, _ in have] == [(s, f) for s, f, _ in want], ds
        for (_, _, a), (_, _, b) in zip(have, want):
            assert math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-12), ds


def test_resumable_selection_restarts(spark, tmp_path):
    rows = rows_frame(spark, SELECTION_LINES)
    state = str(tmp_path / "state")
    first = picks(sel.forward_select_resumable(rows, state, k=2))
    resumed = picks(sel.forward_select_resumable(rows, state, k=5))
    full = picks(sel.forward_select(rows, k=5))
    assert first == full[:2]
    assert resumed == full


def test_rejects_k_below_one(spark):
    with pytest.raises(ValueError):
        sel.forward_select(rows_frame(spark, SELECTION_LINES), k=0)


def test_result_ignores_partitioning_and_order(spark, small_tables):
    from pyspark.sql import functions as F

    rows = labelled(spark, small_tables).persist()
    base = sorted(tuple(r) for r in sel.forward_select(rows, k=4).collect())
    shuffled = rows.repartition(13, F.rand(3)).orderBy(F.rand(5))
    again = sorted(tuple(r) for r in sel.forward_select(shuffled, k=4).collect())
    assert [r[:3] for r in again] == [r[:3] for r in base]
    for a, b in zip(again, base):
        assert math.isclose(a[3], b[3], rel_tol=1e-9)


def test_fewer_scans_than_picks(spark, small_tables):
    scans = []

    def counted(*args, **kwargs):
        scans.append(1)
        return gram_columns(*args, **kwargs)

    gram_columns = sel.gram_columns
    rows = labelled(spark, small_tables).select("dataset_id", "label", "features").persist()
    state = sel.initial_state(rows)
    picks, last = sel.run_selection(rows, state, 10, ["dataset_id"], compute_gram=counted)
    last.unpersist()
    rows.unpersist()
    assert max(p[1] for p in picks) == 10
    assert len(scans) < 10
