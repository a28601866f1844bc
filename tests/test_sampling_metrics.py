"""Hash sampling, value subtraction and curve metrics."""

from __future__ import annotations

import hashlib
import math

import numpy as np
from pyspark.sql import functions as F

from fixtures import rows_frame
from pickwise.functions.hashing import seeded_unit_hash
from pickwise.operators import sampling


def test_hash_matches_md5(spark):
    ids = [1, 7000000012150, 2**62 + 5]
    df = spark.createDataFrame([(i,) for i in ids], "row_id bigint")
    got = {r["row_id"]: r["h"] for r in df.select("row_id", seeded_unit_hash(11, F.col("row_id")).alias("h")).collect()}
    for i in ids:
        assert got[i] == int(hashlib.md5(f"11:{i}".encode()).hexdigest()[:8], 16)


def test_split_is_disjoint_and_covering(spark):
    df = spark.range(1000).withColumnRenamed("id", "row_id")
    train, test = sampling.random_split(df)
    a = {r[0] for r in train.collect()}
    b = {r[0] for r in test.collect()}
    assert not a & b and len(a | b) == 1000
    assert 600 < len(a) < 800
    again = {r[0] for r in sampling.random_split(df.repartition(7))[0].collect()}
    assert again == a


def test_subtraction_keeps_surviving_copies(spark):
    left = rows_frame(spark, [("a", {1: 1.0}), ("a", {1: 1.0}), ("b", {2: 1.0}), ("b", {2: 1.0})])
    right = rows_frame(spark, [("a", {1: 1.0})])
    out = sampling.subtract_rows(left, right)
    assert sorted(r["label"] for r in out.collect()) == ["b", "b"]


def test_subtraction_ignores_zero_cells(spark):
    left = rows_frame(spark, [("a", {1: 1.0, 2: 0.0}), ("b", {})])
    right = rows_frame(spark, [("a", {1: 1.0})])
    assert [r["label"] for r in sampling.subtract_rows(left, right).collect()] == ["b"]


def scored(spark, pairs):
    return spark.createDataFrame(
        [(1, i, s, y) for i, (s, y) in enumerate(pairs)], "run_id int, row_id bigint, score double, y int"
    )
