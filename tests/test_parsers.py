"""Parsers of the three raw formats, on hand-made lines including odd ones."""

from __future__ import annotations

from pyspark.sql import types as T

from pickwise.sources import dense, index_lists

META_SCHEMA = (
    "dataset_id int, name string, kind string, width int, positive_label string, "
    "label_suffix string, missing_token string, thresholds array<double>"
)


def meta(spark, rows):
    return spark.createDataFrame(rows, META_SCHEMA)


def sparse_lines(spark, lines, dataset_id=1):
    return spark.createDataFrame(
        [(dataset_id, "f.libsvm", i + 1, line) for i, line in enumerate(lines)],
        "dataset_id int, file_name string, line_no bigint, line string",
    )


def dense_lines(spark, lines):
    return spark.createDataFrame(
        [(2, "f.csv", i + 1, line) for i, line in enumerate(lines)],
        "dataset_id int, file_name string, line_no bigint, line string",
    )


DENSE_META = [(2, "d", "dense_csv", 5, "ad", ".", "?", [320.0, 320.0, 320.0])]


def test_dense_binary_and_plain(spark):
    lines = ["321, 320,1.5,1,0,ad.", "?,   ?,  ?,?,1,nonad.", "10,400,40,0,0.0,nonad.", "1,2,3,ad.", "1,2,12o,0,0,ad.", "1,1,1,1,1, AD."]
    recs = dense.parse_records(dense_lines(spark, lines), meta(spark, DENSE_META)).persist()
    reasons = {r["line_no"]: r["reason"] for r in recs.collect()}
    assert reasons == {1: None, 2: None, 3: None, 4: "field_count", 5: "bad_number", 6: None}
    valid = recs.where("reason is null")
    binary = {r["line_no"]: (r["label"], [(c["feature_id"], c["value"]) for c in r["features"]]) for r in dense.convert_binary(valid).collect()}
    assert binary[1] == (1, [(1, 1.0), (4, 1.0)])
    assert binary[2] == (0, [(5, 1.0)])
    assert binary[3] == (0, [(2, 1.0)])
    assert binary[6][0] == 0
    plain = {r["line_no"]: (r["label"], [(c["feature_id"], c["value"]) for c in r["features"]]) for r in dense.convert_plain(valid).collect()}
    assert plain[1] == ("ad", [(1, 321.0), (2, 320.0), (3, 1.5), (4, 1.0)])
    assert plain[2] == ("nonad", [(5, 1.0)])
    assert plain[3] == ("nonad", [(1, 10.0), (2, 400.0), (3, 40.0)])
    assert plain[6][0] == "AD"
    maxima = {r["column_index"]: (r["max_value"], r["n_missing"]) for r in dense.column_maxima(valid).collect()}
    assert maxima == {1: (321.0, 1), 2: (400.0, 1), 3: (40.0, 1)}


def test_index_lists_and_labels(spark):
    idx = spark.createDataFrame(
        [(3, "s", 1, "2 7 100000 "), (3, "s", 2, ""), (3, "s", 3, "7"), (3, "s", 4, "7x 2"), (3, "t", 1, "1"), (3, "t", 2, "2")],
        "dataset_id int, file_stem string, line_no bigint, line string",
    )
    lab = spark.createDataFrame(
        [(3, "s", 1, "1"), (3, "s", 2, " -1"), (3, "s", 3, "-1"), (3, "s", 4, "1"), (3, "t", 1, "1")],
        "dataset_id int, file_stem string, line_no bigint, line string",
    )
    m = meta(spark, [(3, "d", "index_list", 100000, "1", None, None, None)])
    rows = {r["line_no"]: (r["label"], [(c["feature_id"], c["value"]) for c in r["features"]]) for r in index_lists.convert(idx, lab, m).collect()}
    assert rows == {1: (1, [(2, 1.0), (7, 1.0), (100000, 1.0)]), 2: (0, []), 3: (0, [(7, 1.0)])}
    bad = {r["file_stem"]: (r["n_index_lines"], r["n_label_lines"]) for r in index_lists.misaligned_stems(idx, lab).collect()}
    assert bad == {"t": (2, 1)}
    q = sorted((r["file_stem"], r["line_no"], r["reason"]) for r in index_lists.invalid_index_lines(idx, lab, m).collect())
    assert q == [("s", 4, "bad_token"), ("t", 1, "label_count"), ("t", 2, "label_count")]
