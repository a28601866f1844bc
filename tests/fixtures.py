"""Small hand-made inputs shared by the tests."""

from __future__ import annotations

from pyspark.sql import types as T

ROWS_SCHEMA = T.StructType(
    [
        T.StructField("dataset_id", T.IntegerType()),
        T.StructField("row_id", T.LongType()),
        T.StructField("label", T.StringType()),
        T.StructField(
            "features",
            T.ArrayType(
                T.StructType(
                    [T.StructField("feature_id", T.IntegerType()), T.StructField("value", T.DoubleType())]
                )
            ),
        ),
    ]
)

# Five features: 2 copies 1, 3 never occurs, the last row is empty.
SELECTION_LINES = [
    ("1", {1: 1.0, 2: 1.0, 5: 1.0}),
    ("1", {1: 1.0, 2: 1.0}),
    ("1", {4: 1.0, 5: 1.0}),
    ("0", {5: 1.0}),
    ("0", {5: 2.0}),
    ("0", {4: 1.0}),
    ("0", {5: 1.0}),
    ("0", {}),
]


def rows_frame(spark, lines, dataset_id=1):
    data = [
        (dataset_id, i + 1, label, [(f, v) for f, v in sorted(cells.items())])
        for i, (label, cells) in enumerate(lines)
    ]
    return spark.createDataFrame(data, ROWS_SCHEMA)
