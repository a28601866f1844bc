"""Class and feature statistics jobs over a folder of tables.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame computed
from the current labelled instances.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pickwise.operators import stats
from pickwise.operators.projection import project_features as project
from pickwise.plans.common import current, datasets, labelled
from pickwise.session import load_table

KEYS = ("dataset_id",)
PROJECTION_IDS = (2, 3, 5, 7, 11, 13, 17, 19, 23, 29)


def class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current labelled instances per data set and class."""
    return stats.class_sizes(labelled(spark, tables_dir, ("dataset_id", "label")))


def response_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per class: size, data set size and the on/off response values."""
    t = stats.response_table(labelled(spark, tables_dir, ("dataset_id", "label")))
    return t.select("dataset_id", "label", "n_class", "n_rows", "on_value", "off_value")


def encode_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current labelled row with its class's centered response vector."""
    rows = labelled(spark, tables_dir, ("dataset_id", "label"))
    responses = stats.broadcast_if_small(stats.response_table(rows))
    return rows.join(responses.select("dataset_id", "label", "response"), ["dataset_id", "label"]).select(
        "dataset_id", "row_id", "label", "response"
    )


def feature_class_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per data set, class and feature: sum of values and rows where it occurs."""
    return stats.class_feature_sums(labelled(spark, tables_dir)).select(
        "dataset_id", "label", "feature_id", "value_sum", "n_rows"
    )


def feature_response_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inner product of every occurring feature with every class response column,
    classes where the feature never occurs included."""
    rows = labelled(spark, tables_dir)
    responses, moments = stats.feature_statistics(rows)
    labels = responses.groupBy("dataset_id").agg(
        F.array_sort(F.collect_list(F.struct("class_index", "label"))).alias("_classes")
    )
    return (
        moments.join(F.broadcast(labels), "dataset_id")
        .select("dataset_id", "feature_id", F.arrays_zip("_classes", "e").alias("_z"))
        .select("dataset_id", "feature_id", F.explode("_z").alias("_c"))
        .select(
            "dataset_id",
            F.col("_c._classes.label").alias("label"),
            "feature_id",
            F.col("_c.e").alias("product"),
        )
    )


def feature_sum_squares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per data set and feature: sum of squared values and non-zero count."""
    return (
        stats.cells(labelled(spark, tables_dir), KEYS, with_label=False)
        .groupBy("dataset_id", "feature_id")
        .agg(
            F.sum(F.col("value") * F.col("value")).alias("sum_sq"),
            F.count(F.lit(1)).alias("n_nonzero"),
        )
    )


def score_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Univariate score of every occurring feature.

    The current rows feed both the class sizes and the class sums, so they are
    persisted once instead of being deduplicated twice.
    """
    _, moments = stats.feature_statistics(labelled(spark, tables_dir))
    return stats.first_scores(moments)


def _ranked_scores(spark, tables_dir):
    rows = labelled(spark, tables_dir)
    responses, moments = stats.feature_statistics(rows)
    multi = responses.where(F.col("n_classes") >= 2).select("dataset_id").distinct()
    scores = stats.first_scores(moments).join(multi, "dataset_id", "left_semi")
    order = Window.partitionBy("dataset_id").orderBy(
        F.round("score", 12).desc(), F.col("feature_id").asc()
    )
    return scores, order


def best_feature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best-scoring feature of each data set with at least two classes."""
    scores, _ = _ranked_scores(spark, tables_dir)
    best = F.max(
        F.struct(
            F.round("score", 12).alias("r"), (-F.col("feature_id")).alias("n"), "feature_id", "score"
        )
    )
    return scores.groupBy("dataset_id").agg(best.alias("b")).select(
        "dataset_id", "b.feature_id", "b.score"
    )


def top_univariate_features(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` best features of each data set scored alone, with names.

    Ranking uses a per-data-set window limited to the first ``top`` rows, which
    Spark plans as a group-limit before the shuffle, so each task ships at most
    ``top`` rows per data set.
    """
    scores, order = _ranked_scores(spark, tables_dir)
    ranked = scores.withColumn("rank", F.row_number().over(order).cast("int")).where(
        F.col("rank") <= top
    )
    catalog = load_table(spark, tables_dir, "feature_catalog").select(
        "dataset_id", "feature_id", "feature_name"
    ).dropDuplicates(["dataset_id", "feature_id"])
    return ranked.join(catalog, ["dataset_id", "feature_id"], "left").select(
        "dataset_id", "rank", "feature_id", "score", "feature_name"
    )


ID_CHUNK = 65536


def declared_ids(meta: DataFrame) -> DataFrame:
    """Every ``(dataset_id, feature_id)`` in ``1..width``, generated in chunks.

    Each data set first yields one row per chunk of :data:`ID_CHUNK` ids; the
    chunks are spread over the cluster before they are expanded, so a very wide
    data set is not generated by the single task holding its catalogue row.
    """
    chunks = meta.select(
        "dataset_id",
        "width",
        F.explode(F.sequence(F.lit(0), F.floor((F.col("width") - 1) / ID_CHUNK).cast("int"))).alias("_chunk"),
    ).where(F.col("width") >= 1)
    chunks = chunks.repartition(chunks.sparkSession.sparkContext.defaultParallelism)
    return chunks.select(
        "dataset_id",
        F.explode(
            F.sequence(
                (F.col("_chunk") * ID_CHUNK + 1).cast("int"),
                F.least(F.col("width"), (F.col("_chunk") + 1) * ID_CHUNK).cast("int"),
            )
        ).alias("feature_id"),
    )


def never_occurring_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared features with no non-zero cell in a data set's current labelled rows.

    The candidate ids are generated per data set from its declared width and
    anti-joined with the occurring ids; both sides are keyed by
    ``(dataset_id, feature_id)``, so the join spreads over all tasks.
    """
    rows = labelled(spark, tables_dir)
    present = rows.select("dataset_id").distinct()
    occurring = stats.cells(rows, KEYS, with_label=False).select("dataset_id", "feature_id").distinct()
    declared = declared_ids(datasets(spark, tables_dir).join(present, "dataset_id", "left_semi"))
    return declared.join(occurring, ["dataset_id", "feature_id"], "left_anti")


def feature_gram(spark: SparkSession, tables_dir: str, n_pivots: int = 3) -> DataFrame:
    """Inner products of each data set's three largest-sum-of-squares features
    with every feature (pivots included)."""
    rows = labelled(spark, tables_dir)
    sq = (
        stats.cells(rows, KEYS, with_label=False)
        .groupBy("dataset_id", "feature_id")
        .agg(F.sum(F.col("value") * F.col("value")).alias("sum_sq"))
    )
    order = Window.partitionBy("dataset_id").orderBy(F.col("sum_sq").desc(), F.col("feature_id"))
    pivots = (
        sq.withColumn("_r", F.row_number().over(order))
        .where(F.col("_r") <= n_pivots)
        .select("dataset_id", F.col("feature_id").alias("pivot_id"))
    )
    pivots = stats.broadcast_if_small(pivots)
    pivot_sets = pivots.groupBy("dataset_id").agg(F.collect_list("pivot_id").alias("_pivots"))
    x = rows.join(F.broadcast(pivot_sets), "dataset_id").select(
        "dataset_id",
        "features",
        F.explode(
            F.filter("features", lambda c: F.array_contains(F.col("_pivots"), c["feature_id"]))
        ).alias("_p"),
    )
    return (
        x.select("dataset_id", F.col("_p.feature_id").alias("pivot_id"), F.col("_p.value").alias("_xp"), F.inline("features"))
        .groupBy("dataset_id", "pivot_id", "feature_id")
        .agg(F.sum(F.col("_xp") * F.col("value")).alias("product"))
        .where(F.col("product") != 0)
    )


def feature_gram_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All co-occurring feature pairs ``a <= b`` per data set with their inner
    product and co-occurrence count.

    The output is inherently the set of co-occurring pairs; each row emits the
    pairs of its own cells (``size * (size + 1) / 2``), combined map-side before
    the shuffle on ``(dataset_id, a, b)``.
    """
    rows = labelled(spark, tables_dir)
    a = rows.select("dataset_id", "features", F.posexplode("features").alias("_i", "_a"))
    pairs = a.select(
        "dataset_id",
        "_a",
        F.explode(F.slice("features", F.col("_i") + 1, F.size("features") - F.col("_i"))).alias("_b"),
    )
    return pairs.groupBy(
        "dataset_id",
        F.col("_a.feature_id").alias("feature_a"),
        F.col("_b.feature_id").alias("feature_b"),
    ).agg(
        F.sum(F.col("_a.value") * F.col("_b.value")).alias("product"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def dataset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per data set and class: size, response values, row count, declared width,
    non-zero cell count and unlabelled count."""
    cur = current(spark, tables_dir, ("dataset_id", "label", "features"))
    from pickwise.operators.instances import clean_label, labelled_rows

    rows = labelled_rows(cur)
    responses = stats.response_table(rows)
    per_ds = (
        cur.withColumn("_is_lab", clean_label("label").isNotNull())
        .groupBy("dataset_id")
        .agg(
            F.sum(
                F.when(
                    F.col("_is_lab"),
                    F.size(F.filter("features", lambda c: c["value"] != 0)),
                ).otherwise(0)
            )
            .cast("bigint")
            .alias("n_cells"),
            F.sum(F.when(F.col("_is_lab"), 0).otherwise(1)).cast("bigint").alias("n_unlabelled"),
        )
    )
    meta = datasets(spark, tables_dir).select("dataset_id", F.col("width").alias("n_features"))
    return (
        responses.join(per_ds, "dataset_id")
        .join(F.broadcast(meta), "dataset_id", "left")
        .select(
            "dataset_id",
            "label",
            "n_class",
            "on_value",
            "off_value",
            "n_rows",
            "n_features",
            "n_cells",
            "n_unlabelled",
        )
    )


def project_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current labelled rows projected onto a fixed id set, renumbered 1..k."""
    return project(labelled(spark, tables_dir), PROJECTION_IDS).select(
        "dataset_id", "row_id", "label", "features"
    )


# -- reference SQL (DuckDB, over views named after the tables) -----------------------------

# Current labelled instances: latest version per row id, trimmed label, zero
# cells dropped. Shared opening of the statistics queries below.
CURRENT_LABELLED_SQL = """
WITH cur AS (
    SELECT * FROM instances
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) = 1
), lab AS (
    SELECT row_id, dataset_id, trim(label) AS label,
           list_filter(features, lambda c: c.value <> 0) AS features
    FROM cur
    WHERE label IS NOT NULL AND trim(label) <> ''
), cells AS (
    SELECT dataset_id, label, c.feature_id AS feature_id, c.value AS value
    FROM (SELECT dataset_id, label, unnest(features) AS c FROM lab)
), sizes AS (
    SELECT dataset_id, label, count(*)::BIGINT AS n_class,
           (sum(count(*)) OVER (PARTITION BY dataset_id))::BIGINT AS n_rows,
           count(*) OVER (PARTITION BY dataset_id) AS n_classes
    FROM lab GROUP BY dataset_id, label
), sums AS (
    SELECT dataset_id, label, feature_id, sum(value) AS m, count(*)::BIGINT AS n_nz, sum(value * value) AS sq
    FROM cells GROUP BY dataset_id, label, feature_id
), totals AS (
    SELECT dataset_id, feature_id, sum(m) AS t, sum(sq) AS v FROM sums GROUP BY dataset_id, feature_id
), products AS (
    SELECT s.dataset_id, s.label, f.feature_id,
           (coalesce(x.m, 0) - s.n_class * f.t / s.n_rows) / sqrt(s.n_class) AS product
    FROM sizes s JOIN totals f ON s.dataset_id = f.dataset_id
    LEFT JOIN sums x ON x.dataset_id = s.dataset_id AND x.label = s.label AND x.feature_id = f.feature_id
), scores AS (
    SELECT p.dataset_id, p.feature_id, sum(p.product * p.product) / any_value(f.v) AS score
    FROM products p JOIN totals f USING (dataset_id, feature_id)
    WHERE f.v > 0
    GROUP BY p.dataset_id, p.feature_id
)
"""

CLASS_COUNTS_SQL = CURRENT_LABELLED_SQL + """
SELECT dataset_id, label, n_class FROM sizes
"""

RESPONSE_VALUES_SQL = CURRENT_LABELLED_SQL + """
SELECT dataset_id, label, n_class, n_rows,
       1 / sqrt(n_class) - sqrt(n_class) / n_rows AS on_value,
       -sqrt(n_class) / n_rows AS off_value
FROM sizes
"""

FEATURE_CLASS_SUMS_SQL = CURRENT_LABELLED_SQL + """
SELECT dataset_id, label, feature_id, m AS value_sum, n_nz AS n_rows FROM sums
"""

FEATURE_SUM_SQUARES_SQL = CURRENT_LABELLED_SQL + """
SELECT dataset_id, feature_id, sum(value * value) AS sum_sq, count(*)::BIGINT AS n_nonzero
FROM cells GROUP BY dataset_id, feature_id
"""

FEATURE_RESPONSE_PRODUCTS_SQL = CURRENT_LABELLED_SQL + """
SELECT dataset_id, label, feature_id, product FROM products
"""

SCORE_FEATURES_SQL = CURRENT_LABELLED_SQL + """
SELECT dataset_id, feature_id, score FROM scores
"""

BEST_FEATURE_SQL = CURRENT_LABELLED_SQL + """
SELECT dataset_id, feature_id, score FROM scores
WHERE dataset_id IN (SELECT dataset_id FROM sizes WHERE n_classes >= 2)
QUALIFY row_number() OVER (PARTITION BY dataset_id ORDER BY round(score, 12) DESC, feature_id) = 1
"""

TOP_UNIVARIATE_FEATURES_SQL = CURRENT_LABELLED_SQL + """
, ranked AS (
    SELECT dataset_id, feature_id, score,
           row_number() OVER (PARTITION BY dataset_id ORDER BY round(score, 12) DESC, feature_id)::INTEGER AS rank
    FROM scores
    WHERE dataset_id IN (SELECT dataset_id FROM sizes WHERE n_classes >= 2)
)
SELECT r.dataset_id, r.rank, r.feature_id, r.score, c.feature_name
FROM ranked r
LEFT JOIN (SELECT DISTINCT dataset_id, feature_id, feature_name FROM feature_catalog) c
  ON c.dataset_id = r.dataset_id AND c.feature_id = r.feature_id
WHERE r.rank <= 20
"""

NEVER_OCCURRING_FEATURES_SQL = CURRENT_LABELLED_SQL + """
, declared AS (
    SELECT d.dataset_id, unnest(generate_series(1, d.width))::INTEGER AS feature_id
    FROM datasets d WHERE d.dataset_id IN (SELECT dataset_id FROM lab)
)
SELECT dataset_id, feature_id FROM declared
WHERE (dataset_id, feature_id) NOT IN (SELECT DISTINCT dataset_id, feature_id FROM cells)
"""

DATASET_SUMMARY_SQL = CURRENT_LABELLED_SQL + """
, per_ds AS (
    SELECT dataset_id,
           sum(CASE WHEN label IS NOT NULL AND trim(label) <> ''
                    THEN len(list_filter(features, lambda c: c.value <> 0)) ELSE 0 END)::BIGINT AS n_cells,
           sum(CASE WHEN label IS NOT NULL AND trim(label) <> '' THEN 0 ELSE 1 END)::BIGINT AS n_unlabelled
    FROM cur GROUP BY dataset_id
)
SELECT s.dataset_id, s.label, s.n_class,
       1 / sqrt(s.n_class) - sqrt(s.n_class) / s.n_rows AS on_value,
       -sqrt(s.n_class) / s.n_rows AS off_value,
       s.n_rows, d.width AS n_features, p.n_cells, p.n_unlabelled
FROM sizes s JOIN per_ds p USING (dataset_id) LEFT JOIN datasets d USING (dataset_id)
"""
