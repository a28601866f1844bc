"""Current instances: the latest delivered version of every row id.

The instance table receives every version of a row as it lands, exact
redeliveries included. Almost every job works on the *current* labelled rows:
per ``row_id`` the version with the greatest ``loaded_at``, its label trimmed,
rows without a label left out, and stored zero cells dropped.

Most rows are delivered once. Their cells stay where they are read: only the row
ids are counted, and the rows of ids that occur more than once are grouped by
``row_id`` to choose the latest version. The key is the row id, not the data set, so
a hot data set spreads over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickwise.functions.cells import drop_zero_cells
from pickwise.session import cut_lineage

# Row ids that are sent to every task, about 100 MB there.
BROADCAST_IDS = 4_000_000

INSTANCE_COLUMNS = (
    "row_id",
    "dataset_id",
    "label",
    "features",
    "observed_at",
    "loaded_at",
    "source_file",
)


def latest_versions(
    instances: DataFrame,
    columns: Sequence[str] = ("dataset_id", "label", "features"),
    count_versions: bool = False,
    keys: Sequence[str] = ("row_id",),
) -> DataFrame:
    """One row per ``row_id``: the version with the greatest ``loaded_at``.

    Versions sharing ``row_id`` and ``loaded_at`` are identical, so ``max_by`` is
    deterministic. Only ``columns`` are read from storage (column pruning), plus
    the key and ``loaded_at``. With ``count_versions`` the result also carries
    ``n_versions``, the number of distinct ``loaded_at`` values of the row id.
    ``keys`` may add columns that follow from the row id, such as its bucket.
    """
    payload = [c for c in columns if c not in keys]
    carried = payload if "loaded_at" in payload else [*payload, "loaded_at"]
    rows = instances.select(*keys, *carried)
    repeated = _repeated_ids(rows) if "features" in payload else None
    if repeated is None:
        return _choose_latest(rows, keys, payload, count_versions)
    marked = rows.join(F.broadcast(repeated.withColumn("_repeated", F.lit(True))), "row_id", "left")
    # A version without a time is never the latest one, even if it is the only one.
    several = F.col("_repeated").isNotNull() | F.col("row_id").isNull() | F.col("loaded_at").isNull()
    single = marked.where(~several).select(*keys, *payload, *([F.lit(1).alias("n_versions")] if count_versions else []))
    return single.unionByName(_choose_latest(marked.where(several), keys, payload, count_versions))


def _repeated_ids(rows: DataFrame) -> DataFrame | None:
    """The row ids that occur more than once, or None if grouping all rows is the better way:
    when these are too many to send, or the rows too few to keep all cores busy where they are read."""
    if rows.rdd.getNumPartitions() < rows.sparkSession.sparkContext.defaultParallelism:
        return None
    repeated = cut_lineage(rows.groupBy("row_id").count().where("count > 1 and row_id is not null").select("row_id"), "repeated-ids")
    return repeated if repeated.count() <= BROADCAST_IDS else None


def _choose_latest(rows: DataFrame, keys: Sequence[str], payload: Sequence[str], count_versions: bool) -> DataFrame:
    carried = payload if "loaded_at" in payload else [*payload, "loaded_at"]
    aggs = [F.max_by(F.struct(*carried), "loaded_at").alias("_v")]
    if count_versions:
        aggs.append(F.count_distinct("loaded_at").cast("int").alias("n_versions"))
    out = rows.groupBy(*keys).agg(*aggs)
    return out.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in payload], *(["n_versions"] if count_versions else []))


def clean_label(label: str = "label"):
    """Label without surrounding white space; empty after trimming counts as missing."""
    trimmed = F.btrim(F.col(label), F.lit(" \t\n\r\x0b\x0c"))
    return F.when(trimmed != F.lit(""), trimmed)


def labelled_rows(current: DataFrame) -> DataFrame:
    """Current rows with a label: label trimmed, zero cells dropped."""
    out = current.withColumn("label", clean_label("label")).where(F.col("label").isNotNull())
    if "features" in current.columns:
        out = out.withColumn("features", drop_zero_cells("features"))
    return out


def current_labelled(
    instances: DataFrame, columns: Sequence[str] = ("dataset_id", "label", "features")
) -> DataFrame:
    """Shortcut: latest version per row id, then :func:`labelled_rows`."""
    cols = list(columns)
    if "label" not in cols:
        cols.append("label")
    return labelled_rows(latest_versions(instances, cols))
