"""File-level readers and writers, and the selector as a pyspark.ml stage."""

from __future__ import annotations

from pyspark.ml import Pipeline

from fixtures import SELECTION_LINES, rows_frame
from pickwise.operators.estimator import ForwardSelector
from pickwise.sources import dense, index_lists


def test_dense_files(spark, tmp_path):
    p = tmp_path / "ads.csv"
    p.write_text("321, 320,1.5,1,0,ad.\n?,   ?,  ?,?,1,nonad.\n10,400,40,0,0.0,nonad.\n")
    recs = dense.read_files(spark, str(p), width=5, positive_label="ad", thresholds=[320.0, 320.0, 320.0])
    got = {r["line_no"]: [(c["feature_id"], c["value"]) for c in r["features"]] for r in dense.convert_binary(recs).collect()}
    assert got == {1: [(1, 1.0), (4, 1.0)], 2: [(5, 1.0)], 3: [(2, 1.0)]}


def test_index_files(spark, tmp_path):
    (tmp_path / "x.data").write_text("2 7 100000 \n\n7\n")
    (tmp_path / "x.labels").write_text("1\n-1\n-1\n")
    rows = index_lists.read_files(spark, str(tmp_path / "x.data"), str(tmp_path / "x.labels"), width=100000)
    got = {r["line_no"]: (r["label"], [c["feature_id"] for c in r["features"]]) for r in rows.collect()}
    assert got == {1: (1, [2, 7, 100000]), 2: (0, []), 3: (0, [7])}
    (tmp_path / "y.labels").write_text("1\n-1\n")
    assert index_lists.read_files(spark, str(tmp_path / "x.data"), str(tmp_path / "y.labels"), width=100000).count() == 0


def test_selector_in_a_pipeline(spark):
    rows = rows_frame(spark, SELECTION_LINES)
    model = Pipeline(stages=[ForwardSelector(k=2)]).fit(rows)
    picked = sorted(r["feature_id"] for r in model.stages[0].picks.collect())
    assert picked == [1, 5]
    out = {r["row_id"]: [(c["feature_id"], c["value"]) for c in r["features"]] for r in model.transform(rows).collect()}
    assert out[1] == [(1, 1.0), (2, 1.0)] and out[5] == [(2, 2.0)]
