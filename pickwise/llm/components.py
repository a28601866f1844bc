"""Connected components of a graph that is stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickwise.session import cut_lineage


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest of them.

    With ``larger`` each node passes on its larger neighbours, otherwise itself
    and its smaller ones. Both keep the components as they are.
    """
    if larger:
        ways = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        ways = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = ways.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    passed = ways.join(least, "a")
    if larger:
        passed = passed.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        passed = passed.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b"))
        )
    return passed.where(F.col("a") != F.col("b")).distinct()


def connect(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a, b``): the smallest node it is connected with.

    Alternates between two kinds of stars until nothing changes, which takes
    about as many rounds as the logarithm of the number of nodes.
    """
    links = links.select("a", "b")
    before = None
    while True:
        links = cut_lineage(_star(_star(links, True), False), "links")
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
