"""Expressions over sparse cell arrays ``array<struct<feature_id:int, value:double>>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CELL_TYPE = T.StructType(
    [T.StructField("feature_id", T.IntegerType()), T.StructField("value", T.DoubleType())]
)
CELLS_TYPE = T.ArrayType(CELL_TYPE)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drop_zero_cells(features: Column | str) -> Column:
    """Keep only cells whose value is non-zero; a stored 0.0 counts as absent."""
    return F.filter(_col(features), lambda c: c["value"] != F.lit(0.0))


def cell_value(features: Column | str, feature_id: Column | str | int) -> Column:
    """Value of one feature in a row (0.0 when absent)."""
    fid = F.lit(feature_id) if isinstance(feature_id, int) else _col(feature_id)
    return F.aggregate(
        F.filter(_col(features), lambda c: c["feature_id"] == fid),
        F.lit(0.0),
        lambda acc, c: acc + c["value"],
    )


def sum_of_squares(values: Column | str) -> Column:
    """Sum of squares of a numeric array."""
    return F.aggregate(_col(values), F.lit(0.0), lambda acc, x: acc + x * x)


def format_number(x: Column | str) -> Column:
    """Print a double so that parsing the text gives back the same double.

    Spark prints doubles with Java's shortest round-trip form (``1.0``,
    ``0.563``, ``1.0E-5``); all of these are accepted by the sparse-line parser.
    """
    return _col(x).cast("string")


def libsvm_line(label: Column | str, features: Column | str) -> Column:
    """``label id:value id:value ...`` with no trailing space; zero cells are left out."""
    cells = F.transform(
        drop_zero_cells(features),
        lambda c: F.concat(c["feature_id"].cast("string"), F.lit(":"), format_number(c["value"])),
    )
    return F.concat_ws(" ", _col(label).cast("string"), cells)
