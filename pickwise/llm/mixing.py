"""Mix sources to target weights by weighted sampling without replacement.

Each source gets a budget of words. Whole passes over a source come first; what
is left of its budget is filled with documents in the order of exponential keys
``-ln(u) / quality`` (Efraimidis and Spirakis), where ``u`` is drawn from a hash
of the document, so that reruns agree and better documents tend to come first.

The documents of a source are never sorted in one place. Their keys fall into
bins, the bins' totals tell in which bin the budget ends, and only that bin is
sorted. What remains is one cut-off key per source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pickwise.llm.texts import word_count
from pickwise.session import cut_lineage, load_table

MAX_PASSES = 3
KEY_BINS = 4096
# A source may miss its budget by this share without a search for a better fit.
CLOSE_ENOUGH = 0.005
# Above this many sources their table is joined by a shuffle, not broadcast.
BROADCAST_SOURCES = 50_000


def source_targets(totals: DataFrame, max_passes: int = MAX_PASSES) -> DataFrame:
    """Word budgets per source from ``source, source_size``.

    Sources in code point order, null last, weigh 1, 2, 3, 1, 2, 3 and so on.
    They share the total of all sizes by weight; no budget exceeds
    ``max_passes`` times its source, and the excess goes to the others by
    weight. The budgets are then ``level * weight`` for one common level, found
    by going through the sources in the order in which they reach their limit.
    The table has one row per source, so these windows stay small.
    """
    everything = Window.partitionBy()
    ranked = totals.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    limits = ranked.select(
        "source",
        "source_size",
        ((F.col("rank") - 1) % 3 + 1).alias("weight"),
        (F.col("source_size") * max_passes).alias("limit"),
        F.sum("source_size").over(everything).alias("total"),
    )
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    left = F.col("total") - F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    steps = limits.select(
        "*",
        F.row_number().over(order).alias("step"),
        left.alias("left"),
        F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)).alias("weights"),
    )
    # The first source that stays within its limit when all before it are at theirs sets the level.
    fits = F.col("left") * F.col("weight") <= F.col("limit") * F.col("weights")
    first = F.min(F.when(fits, F.struct("step", (F.col("left") / F.col("weights")).alias("level")))).over(everything)
    return steps.select("*", first.alias("first")).select(
        "source",
        "source_size",
        F.when(F.col("step") < F.col("first.step"), F.col("limit"))
        .otherwise(F.col("first.level") * F.col("weight"))
        .cast("double")
        .alias("target"),
    )


def sampling_key(text: Column, size: Column, seed: int) -> Column:
    """Exponential key of a document, smaller for documents of prose.

    The quality weight falls with the number of tokens that hold digits or symbols.
    """
    symbols = F.coalesce(F.regexp_count(text, F.lit(r"[^\p{L}\s.,]+")), F.lit(0))
    quality = (size + 1) / (size + 1 + symbols)
    draw = F.xxhash64(F.lit(seed), F.col("doc_id"), text)
    return -F.log((F.pmod(draw, F.lit(2**52)) + 0.5) / float(2**52)) / quality


def source_plan(sized: DataFrame, max_passes: int = MAX_PASSES) -> DataFrame:
    """One row per source of ``source, size, key`` rows: its budget, whole passes and cut-off key.

    A document is taken once more than ``passes`` if its key is at most ``cut_key``.
    ``gap`` is what the documents up to there leave of the budget.
    """
    # exp(-key) lies in (0, 1): equal bins of it hold comparable numbers of documents.
    binned = sized.withColumn("bin", F.floor((1 - F.exp(-F.col("key"))) * KEY_BINS).cast("int"))
    bins = binned.groupBy("source", "bin").agg(F.sum("size").alias("bin_size"), F.max("key").alias("last_key"))
    totals = bins.groupBy("source").agg(F.sum("bin_size").alias("source_size"))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    budgets = (
        source_targets(totals, max_passes)
        .withColumn("passes", passes)
        .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
        .withColumnRenamed("source", "of")
    )
    same = F.col("source").eqNullSafe(F.col("of"))
    running = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    placed = bins.withColumn("before", F.coalesce(F.sum("bin_size").over(running), F.lit(0))).join(budgets, same)
    end = F.col("before") + F.col("bin_size")
    full = placed.where(end <= F.col("rest")).select("source", F.struct("last_key", end.alias("filled")).alias("cut"))
    ends = placed.where((end > F.col("rest")) & (F.col("before") < F.col("rest")))
    ends = ends.select("of", F.col("bin").alias("b"), "before", "rest")
    within = Window.partitionBy("source", "bin").orderBy("key").rowsBetween(Window.unboundedPreceding, 0)
    last = (
        binned.join(ends, same & (F.col("bin") == F.col("b")))
        .withColumn("filled", F.col("before") + F.sum("size").over(within))
        .where(F.col("filled") <= F.col("rest"))
        .select("source", F.struct(F.col("key").alias("last_key"), "filled").alias("cut"))
    )
    cuts = full.unionByName(last).groupBy("source").agg(F.max("cut").alias("cut"))
    return budgets.join(cuts, same, "left").select(
        "of",
        "source_size",
        "target",
        "passes",
        F.coalesce("cut.last_key", F.lit(-1.0)).alias("cut_key"),
        F.array().cast("array<double>").alias("more_keys"),
        (F.col("rest") - F.coalesce("cut.filled", F.lit(0))).alias("gap"),
    )


def fill_gaps(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Give each source the further document that brings it nearest to its budget, if any does."""
    further = sized.join(plan, F.col("source").eqNullSafe(F.col("of")))
    further = further.where((F.col("key") > F.col("cut_key")) & ~F.array_contains("more_keys", F.col("key")))
    miss = F.abs(F.col("size") - F.col("gap"))
    best = further.where(miss < F.col("gap")).groupBy("source").agg(F.min(F.struct(miss.alias("miss"), "key", "size")).alias("best"))
    found = plan.join(best, F.col("source").eqNullSafe(F.col("of")), "left")
    more = F.when(F.col("best").isNull(), F.col("more_keys")).otherwise(F.array_append("more_keys", F.col("best.key")))
    return found.select(
        "of", "source_size", "target", "passes", "cut_key", more.alias("more_keys"),
        (F.col("gap") - F.coalesce("best.size", F.lit(0))).alias("gap"),
    )


def with_times(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Join the plan of each row's source and count how often the row is taken (``times``)."""
    joined = sized.join(plan, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
    extra = F.when((F.col("key") <= F.col("cut_key")) | F.array_contains("more_keys", F.col("key")), 1).otherwise(0)
    return joined.withColumn("times", (F.col("passes") + extra).cast("int"))


def _sized(docs: DataFrame, seed: int) -> DataFrame:
    size = word_count(F.col("text"))
    return docs.withColumn("size", size).withColumn("key", sampling_key(F.col("text"), F.col("size"), seed))


def _stored_plan(sized: DataFrame, max_passes: int) -> DataFrame:
    plan = cut_lineage(source_plan(sized, max_passes), "mixing-plan")
    small = plan.count() <= BROADCAST_SOURCES
    while True:
        # Sources of few documents may need more than one to come near their budget.
        open_gaps = plan.where(F.col("gap") > F.col("target") * CLOSE_ENOUGH).agg(F.sum("gap")).first()[0]
        plan = F.broadcast(plan) if small else plan
        if not open_gaps:
            return plan
        closer = cut_lineage(fill_gaps(sized, plan), "mixing-plan")
        if closer.where(F.col("gap") > F.col("target") * CLOSE_ENOUGH).agg(F.sum("gap")).first()[0] == open_gaps:
            return plan
        plan = closer


def mix(docs: DataFrame, seed: int = 7, max_passes: int = MAX_PASSES) -> DataFrame:
    """How many words of each document the mix takes.

    Returns ``doc_id, size, source_size, target, times, taken`` with one row per
    row of ``docs``. A null text has size 0. A null source is a source of its own.
    Rows that repeat one document are taken or left together. An empty table
    gives an empty result. Columns other than ``doc_id, source, text`` are ignored.
    """
    sized = _sized(docs.select("doc_id", "source", "text"), seed).drop("text")
    sized = cut_lineage(sized, "mixing-sizes")
    return with_times(sized, _stored_plan(sized, max_passes)).select(
        "doc_id", "size", "source_size", "target", "times", (F.col("times") * F.col("size")).alias("taken")
    )


def repeat_taken(docs: DataFrame, seed: int = 7, max_passes: int = MAX_PASSES) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as many times as :func:`mix` takes it."""
    row = F.struct(*docs.columns).alias("row")
    slim = docs.select("doc_id", "source", "text", row)
    sized = cut_lineage(_sized(docs.select("doc_id", "source", "text"), seed).drop("text"), "mixing-sizes")
    taken = with_times(_sized(slim, seed).drop("text"), _stored_plan(sized, max_passes)).where("times > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes of every document (see :func:`mix`)."""
    return mix(load_table(spark, tables_dir, "documents")).drop("times")
