"""Greedy forward selection of the features that best explain the class label.

Method
------
X holds the features (absent cells 0, never centred or scaled) and Y the class
response (see :func:`pickwise.operators.stats.response_table`). At each step
every unselected feature j is scored by ``|Y^T r_j|^2 / |r_j|^2``, where
``r_j`` is the residual of ``x_j`` after a least-squares fit on the selected
columns. That is the fall in squared error of the no-intercept least-squares fit
of Y when j joins, so a feature the selection already reproduces scores nothing
and is skipped. A feature is eligible only while ``|r_j|^2 > 1e-9 |x_j|^2``.
The winner has the highest score rounded to 12 decimals, ties to the lowest id.

Spark plan
----------
Per feature the state is ``g = Y^T r_j`` (one value per response column),
``w = |r_j|^2``, ``v = |x_j|^2`` and ``u``, the coordinates of ``x_j`` on the
orthonormal directions chosen so far. After picking p at step t:

    u_tj = ((X^T X)_pj - u_p . u_j) / sqrt(w_p)
    g_j <- g_j - u_tj * g_p / sqrt(w_p)        w_j <- w_j - u_tj^2

So each step needs one Gram column ``(X^T X)_p.`` and one join of the state with
that column. A scan of the rows computes the columns of all leading features at
once, with map-side aggregation; most later picks find theirs there, so there
are fewer scans than picks. The state is a DataFrame keyed by
``(problem keys, feature_id)`` with one row per feature that occurs; only the
winning row of each problem (a few numbers) reaches the driver. The state is
cached between steps (keeping its partitioning, so only the new Gram column
shuffles) and written as Parquet to the checkpoint folder every
:data:`STORE_EVERY` steps, which bounds recomputation after a lost executor;
:func:`forward_select_resumable` stores it after every pick and restarts after
the last stored one.

All problems (data sets, or data set and period) advance together in the same
jobs, so the job count is ``O(k)``, not ``O(k x problems)``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from pickwise.operators.stats import feature_statistics, score_expr
from pickwise.session import cut_lineage

ELIGIBILITY = 1e-9
TIE_DECIMALS = 12
# Steps between stored (Parquet) states; in between the state stays cached and
# keeps its hash partitioning by (keys, feature_id), so the next step's join
# with the new Gram column shuffles only that column.
STORE_EVERY = 4
# Leading features whose Gram columns are computed in the same scan as the pick's.
FETCHED_AHEAD = 20


def picks_schema(rows: DataFrame, keys: Sequence[str]) -> T.StructType:
    fields = [rows.schema[k] for k in keys]
    return T.StructType(
        [T.StructField(f.name, f.dataType) for f in fields]
        + [
            T.StructField("step", T.IntegerType()),
            T.StructField("feature_id", T.IntegerType()),
            T.StructField("score", T.DoubleType()),
        ]
    )


def initial_state(
    rows: DataFrame, keys: Sequence[str] = ("dataset_id",), encoding: str = "centered"
) -> DataFrame:
    """Selection state before any pick, for problems with at least two classes."""
    responses, moments = feature_statistics(rows, keys, encoding)
    multi = responses.where(F.col("n_classes") >= 2).select(*keys).distinct()
    return (
        moments.where(F.col("v") > 0)
        .join(multi, list(keys), "left_semi")
        .select(
            *keys,
            "feature_id",
            F.col("e").alias("g"),
            F.col("v").alias("w"),
            "v",
            F.array().cast("array<double>").alias("u"),
        )
    )


def eligible_scores(state: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Score of every eligible feature in the state."""
    return state.where(F.col("w") > F.lit(ELIGIBILITY) * F.col("v")).withColumn(
        "score", score_expr("g", "w")
    )


def leaders_per_problem(scored: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """The ``n`` best features per problem with their ``rank``: highest rounded score, then lowest id.

    Each task keeps its own ``n`` best rows before anything is shuffled.
    """
    order = Window.partitionBy(*keys).orderBy(F.round("score", TIE_DECIMALS).desc(), "feature_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n).select(
        *keys, "rank", "feature_id", "score", "w", "g", "u"
    )


def gram_columns(rows: DataFrame, pivots: DataFrame, keys: Sequence[str], apart: Sequence[str] = ()) -> DataFrame:
    """``(X^T X)_pj`` for every pivot p and every feature j: ``keys, apart, pivot_id, feature_id, gram``.

    ``pivots`` (``keys``, ``pivot_id``) holds a few features per problem and is
    broadcast. One scan serves them all: rows without a pivot drop out before the
    explode, and partial aggregation sums per pivot and feature inside each task.
    ``apart`` names columns of ``rows`` whose values are summed apart.
    """
    wanted = pivots.groupBy(*keys).agg(F.collect_set("pivot_id").alias("_pivots"))
    # Every task sends its own sums, so no more tasks than run at once.
    rows = rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism)
    held = rows.join(F.broadcast(wanted), list(keys)).select(
        *keys, *apart, "features", F.inline(F.filter("features", lambda c: F.array_contains("_pivots", c["feature_id"])))
    )
    return (
        held.select(*keys, *apart, F.col("feature_id").alias("pivot_id"), F.col("value").alias("_xp"), F.inline("features"))
        .groupBy(*keys, *apart, "pivot_id", "feature_id")
        .agg(F.sum(F.col("_xp") * F.col("value")).alias("gram"))
    )


class GramColumns:
    """Gram columns of one selection, fetched ahead for the features that lead at the time.

    When the column of a pick is missing, one scan computes the columns of the
    present leaders of all problems. Later picks mostly come from among them.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], compute=gram_columns):
        self.rows, self.keys, self.compute = rows, list(keys), compute
        self.known: set[tuple] = set()
        self.tables: list[DataFrame] = []

    def of(self, winners, leaders, schema: T.StructType) -> DataFrame:
        """The columns of the winners: ``keys, feature_id, gram``."""

        def column(row) -> tuple:
            return (*(row[k] for k in self.keys), int(row["feature_id"]))

        picked = [column(w) for w in winners]
        if not self.known.issuperset(picked):
            new = {*picked, *map(column, leaders)} - self.known
            pivots = self.rows.sparkSession.createDataFrame(sorted(new), schema)
            self.tables.append(cut_lineage(self.compute(self.rows, pivots, self.keys), "gram-columns"))
            self.known |= new
        wanted = F.broadcast(self.rows.sparkSession.createDataFrame(picked, schema))
        # A column is in one table only.
        found = [t.join(wanted, [*self.keys, "pivot_id"]).drop("pivot_id") for t in self.tables]
        return reduce(DataFrame.unionByName, found)


def advance_state(
    state: DataFrame, gram: DataFrame, pivot_info: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Rank-one update of the state after each problem's pick.

    ``pivot_info`` (one row per problem that picked, broadcast) carries the
    pivot id, its ``u``, ``g / sqrt(w)`` and ``sqrt(w)``. The picked features
    leave the state. Problems that did not pick keep their rows unchanged, so
    the final state of every problem stays available.
    """
    dot_u = F.aggregate(
        F.zip_with("u", "_up", lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )
    joined = (
        state.join(F.broadcast(pivot_info), list(keys), "left")
        .where(F.col("pivot_id").isNull() | (F.col("feature_id") != F.col("pivot_id")))
        .join(gram, [*keys, "feature_id"], "left")
        .withColumn("_ut", (F.coalesce("gram", F.lit(0.0)) - dot_u) / F.col("_sw"))
    )
    moved = F.col("pivot_id").isNotNull()
    return joined.select(
        *keys,
        "feature_id",
        F.when(moved, F.zip_with("g", "_gp", lambda a, b: a - F.col("_ut") * b))
        .otherwise(F.col("g"))
        .alias("g"),
        F.when(moved, F.col("w") - F.col("_ut") * F.col("_ut")).otherwise(F.col("w")).alias("w"),
        "v",
        F.when(moved, F.concat("u", F.array("_ut"))).otherwise(F.col("u")).alias("u"),
    )


def _pivot_frames(spark: SparkSession, winners, keys, key_schema):
    pivot_schema = T.StructType(
        list(key_schema)
        + [
            T.StructField("pivot_id", T.IntegerType()),
            T.StructField("_up", T.ArrayType(T.DoubleType())),
            T.StructField("_gp", T.ArrayType(T.DoubleType())),
            T.StructField("_sw", T.DoubleType()),
        ]
    )
    data = []
    for r in winners:
        sw = float(r["w"]) ** 0.5
        data.append(
            tuple(r[k] for k in keys)
            + (int(r["feature_id"]), [float(x) for x in r["u"]], [float(x) / sw for x in r["g"]], sw)
        )
    return spark.createDataFrame(data, pivot_schema)


def pivot_step(state, winners, keys, columns: GramColumns, leaders=(), store: bool = True):
    """Apply one pick per problem (``winners`` rows with keys, feature_id, w, g, u)
    and return the new state: stored as Parquet when ``store``, else cached."""
    key_schema = [state.schema[kname] for kname in keys]
    pivot_info = _pivot_frames(state.sparkSession, winners, keys, key_schema)
    gram = columns.of(winners, leaders, T.StructType([*key_schema, T.StructField("pivot_id", T.IntegerType())]))
    new = advance_state(state, gram, pivot_info, keys)
    return cut_lineage(new) if store else new.persist()


def run_selection(
    rows: DataFrame,
    state: DataFrame,
    k: int,
    keys: Sequence[str],
    start_step: int = 1,
    on_step=None,
    update_after_last: bool = False,
    accept=None,
    compute_gram=gram_columns,
):
    """Drive the loop from ``start_step`` to ``k``.

    Returns ``(picks, state)``: the pick tuples and the last stored state.
    ``on_step(step, state, picks_of_step)`` is called after each step is stored,
    for resumable runs. With ``update_after_last`` the state is also advanced
    past the final pick (needed to report what the final set reproduces). A
    problem ends when ``accept`` (if given) turns its winner down: its state stays
    as it is, so the same winner would come up again.
    """
    picks = []
    previous = None
    columns = GramColumns(rows, keys, compute_gram)
    for step in range(start_step, k + 1):
        leaders = leaders_per_problem(eligible_scores(state, keys), keys, FETCHED_AHEAD).collect()
        winners = [r for r in leaders if r["rank"] == 1]
        if accept is not None:
            winners = [w for w in winners if accept(w)]
        if previous is not None:
            previous.unpersist()
            previous = None
        if not winners:
            break
        step_picks = [
            tuple(r[kname] for kname in keys) + (step, int(r["feature_id"]), float(r["score"]))
            for r in winners
        ]
        picks.extend(step_picks)
        if step < k or update_after_last:
            store = on_step is not None or step % STORE_EVERY == 0
            if state.is_cached:
                previous = state
            state = pivot_step(state, winners, keys, columns, leaders, store)
            if on_step is not None:
                on_step(step, state, step_picks)
        elif on_step is not None:
            on_step(step, None, step_picks)
    return picks, state


def condition_on(rows, state, feature_ids, keys):
    """Advance the state through a given sequence of features, in every problem
    where the feature is still eligible (one that adds nothing is skipped)."""
    columns = GramColumns(rows, keys)
    for fid in feature_ids:
        winners = (
            eligible_scores(state, keys)
            .where(F.col("feature_id") == F.lit(int(fid)))
            .select(*keys, "feature_id", "score", "w", "g", "u")
            .collect()
        )
        if winners:
            state = pivot_step(state, winners, keys, columns)
    return state


def forward_select(
    rows: DataFrame,
    k: int = 10,
    keys: Sequence[str] = ("dataset_id",),
    encoding: str = "centered",
) -> DataFrame:
    """Greedy selection of up to ``k`` features per problem.

    ``rows``: labelled instances with ``keys``, ``label`` and ``features``.
    Returns ``(keys..., step, feature_id, score)``; problems with fewer than two
    classes give no rows. At most rank(X) features are returned.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    keys = list(keys)
    rows = rows.select(*keys, "label", "features").persist()
    try:
        state = cut_lineage(initial_state(rows, keys, encoding))
        picks, last = run_selection(rows, state, k, keys)
        last.unpersist()
    finally:
        rows.unpersist()
    return rows.sparkSession.createDataFrame(picks, picks_schema(rows, keys))


def forward_select_resumable(
    rows: DataFrame,
    state_dir: str,
    k: int = 50,
    keys: Sequence[str] = ("dataset_id",),
    encoding: str = "centered",
) -> DataFrame:
    """Forward selection that stores its progress after every pick.

    ``state_dir`` (shared storage) receives ``picks/step=N`` and ``state/step=N``
    after each step; the state is written before the picks, so the largest step
    with picks always has a complete state. Rerunning with the same folder
    resumes after the last stored pick; steps already stored are not recomputed.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    keys = list(keys)
    spark = rows.sparkSession
    schema = picks_schema(rows, keys)
    picks_path, state_path = f"{state_dir}/picks", f"{state_dir}/state"
    rows = rows.select(*keys, "label", "features").persist()

    def stored_steps():
        try:
            done = spark.read.schema(schema).parquet(picks_path)
            return sorted(r[0] for r in done.select("step").distinct().collect())
        except AnalysisException:
            return []

    def on_step(step, state, step_picks):
        if state is not None:
            state.write.mode("overwrite").parquet(f"{state_path}/step={step:05d}")
        spark.createDataFrame(step_picks, schema).drop("step").write.mode("overwrite").parquet(
            f"{picks_path}/step={step:05d}"
        )

    try:
        steps = stored_steps()
        last = steps[-1] if steps else 0
        if last == 0:
            state = cut_lineage(initial_state(rows, keys, encoding))
            run_selection(rows, state, k, keys, 1, on_step, update_after_last=True)
        elif last < k:
            try:
                state = spark.read.parquet(f"{state_path}/step={last:05d}")
            except AnalysisException:
                state = None
            if state is not None:
                run_selection(rows, state, k, keys, last + 1, on_step, update_after_last=True)
    finally:
        rows.unpersist()
    out = spark.read.schema(schema).parquet(picks_path)
    return out.where(F.col("step") <= k).select(*[f.name for f in schema.fields])
