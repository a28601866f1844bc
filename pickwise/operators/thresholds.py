"""The best cut point of a measurement: the threshold whose binary feature explains the label most.

Every distinct value is a candidate. The class counts above each of them are
running totals along the sorted values, taken in slices of the order, so a
column with any number of distinct values spreads over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickwise.operators.metrics import running_counts
from pickwise.operators.selection import TIE_DECIMALS
from pickwise.operators.stats import broadcast_if_small


def binary_score(above: Column, positive_above: Column, n: Column, n_positive: Column) -> Column:
    """Share of a two-class response explained by a 0/1 feature; null for a feature that is never 1.

    With ``m`` ones, ``m_c`` of them in class c of ``n_c`` rows, the product with
    response column c is ``m_c / sqrt(n_c) - m sqrt(n_c) / n``.
    """

    def product(m_c: Column, n_c: Column) -> Column:
        return m_c / F.sqrt(n_c) - above * F.sqrt(n_c) / n

    e1, e0 = product(positive_above, n_positive), product(above - positive_above, n - n_positive)
    return F.when(above > 0, (e1 * e1 + e0 * e0) / above)


def choose_thresholds(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The best threshold of every column.

    ``values`` holds ``keys`` (one column of measurements each), ``value`` (null:
    missing, never above a threshold), ``y`` (0 or 1) and ``declared``, a
    threshold to compare with, or null. Returns ``keys, threshold, score,
    n_above, declared_score``; equal scores (to 12 decimals) go by the lowest
    threshold. Columns whose rows all have one label give no rows.
    """
    keys = list(keys)
    over = F.col("value") > F.col("declared")
    # One row per column.
    totals = broadcast_if_small(
        values.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("y").alias("n_positive"),
            F.count_if(over).alias("declared_above"),
            F.count_if(over & (F.col("y") == 1)).alias("declared_positive"),
        )
    ).where((F.col("n_positive") > 0) & (F.col("n_positive") < F.col("n")))
    known = values.where(F.col("value").isNotNull()).select(*keys, F.col("value").alias("score"), "y")
    points = running_counts(known, keys).select(
        *keys,
        F.col("score").alias("threshold"),
        (F.col("tp") - F.col("pos")).alias("positive"),
        (F.col("tp") + F.col("fp") - F.col("pos") - F.col("neg")).alias("n_above"),
    )
    scored = points.join(totals, keys).withColumn("score", binary_score(F.col("n_above"), F.col("positive"), F.col("n"), F.col("n_positive")))
    best = scored.where(F.col("score").isNotNull()).groupBy(*keys).agg(
        F.max_by(F.struct("threshold", "score", "n_above"), F.struct(F.round("score", TIE_DECIMALS), -F.col("threshold"))).alias("b")
    )
    declared = binary_score(F.col("declared_above"), F.col("declared_positive"), F.col("n"), F.col("n_positive"))
    return best.join(totals, keys).select(*keys, "b.threshold", "b.score", "b.n_above", declared.alias("declared_score"))
