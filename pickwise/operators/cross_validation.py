"""How many features to select: the error on held-out rows for every number of picks.

The rows are dealt into folds. Each fold is held out once, and features are
selected on the other folds alone. All sums that selection needs add up over
rows, so they are taken once per fold; the training sums of a held-out fold are
the sums of the others. They are added, never subtracted from a total, so that a
feature which occurs in the held-out fold alone has a sum of exactly zero.

The least-squares fits and their held-out errors also follow from such sums, now
over pairs of selected features: a few thousand numbers per data set.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickwise.functions.cells import sum_of_squares
from pickwise.functions.hashing import seeded_unit_hash
from pickwise.operators import selection as sel
from pickwise.operators import stats
from pickwise.session import cut_lineage

HELD_OUT = "held_out"


def _other_folds(folds: int):
    """One row per fold that trains while the row's own fold is not held out."""
    return F.explode(F.filter(F.sequence(F.lit(0), F.lit(folds - 1)), lambda h: h != F.col("fold")))


def training_state(rows: DataFrame, responses: DataFrame, folds: int, keys: Sequence[str]) -> DataFrame:
    """Selection state of every data set and held-out fold before any pick."""
    multi = responses.where(F.col("n_classes") >= 2)
    by_fold = stats.feature_moments(stats.class_feature_sums(rows, [*keys, "fold"]), multi, keys, extra=["fold"])
    shared = by_fold.select(*keys, "feature_id", "e", "v", _other_folds(folds).alias(HELD_OUT))
    summed = shared.groupBy(*keys, HELD_OUT, "feature_id").agg(stats.sum_arrays(F.collect_list("e")).alias("g"), F.sum("v").alias("v"))
    return summed.where(F.col("v") > 0).select(
        *keys, HELD_OUT, "feature_id", "g", F.col("v").alias("w"), "v", F.array().cast("array<double>").alias("u")
    )


def training_gram(folds: int):
    """Gram columns over the training rows; folds that picked the same feature share one scan and one sum."""

    def columns(rows: DataFrame, pivots: DataFrame, keys: Sequence[str]) -> DataFrame:
        base = [k for k in keys if k != HELD_OUT]
        sums = sel.gram_columns(rows, pivots.select(*base, "pivot_id").distinct(), base, apart=["fold"])
        return (
            sums.join(F.broadcast(pivots), [*base, "pivot_id"])
            .where(F.col("fold") != F.col(HELD_OUT))
            .groupBy(*keys, "pivot_id", "feature_id")
            .agg(F.sum("gram").alias("gram"))
        )

    return columns


def selected_sums(rows: DataFrame, responses: DataFrame, picks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per fold, the products of selected features with each other and with the response.

    Returns ``keys, fold, i, j, product``; ``j`` is 0 for the row with the
    response (``response`` holds its columns then) and ``i`` = ``j`` = 0 for the
    squared length of the response itself.
    """
    # As many ids per data set as its folds picked.
    chosen = picks.groupBy(*keys).agg(F.collect_set("feature_id").alias("_chosen"))
    known = rows.join(F.broadcast(chosen), list(keys), "left").join(
        F.broadcast(responses.select(*keys, "label", "response")), [*keys, "label"]
    )
    kept = known.select(
        *keys,
        "fold",
        "response",
        F.coalesce(F.filter("features", lambda c: F.array_contains("_chosen", c["feature_id"])), F.array()).alias("cells"),
    )
    one = kept.select(*keys, "fold", "response", "cells", F.inline("cells")).withColumnsRenamed({"feature_id": "i", "value": "x"})
    pairs = one.select(*keys, "fold", "i", "x", F.inline("cells")).groupBy(*keys, "fold", "i", F.col("feature_id").alias("j")).agg(
        F.sum(F.col("x") * F.col("value")).alias("product")
    )
    targets = (
        one.select(*keys, "fold", "i", "x", F.posexplode("response").alias("column", "y"))
        .groupBy(*keys, "fold", "i", (-F.col("column") - 1).cast("int").alias("j"))
        .agg(F.sum(F.col("x") * F.col("y")).alias("product"))
    )
    lengths = kept.groupBy(*keys, "fold").agg(F.sum(sum_of_squares("response")).alias("product"))
    none = F.lit(0)
    return pairs.unionByName(targets).unionByName(lengths.select(*keys, "fold", none.alias("i"), none.alias("j"), "product"))


def _held_out_errors(order: list[int], gram: np.ndarray, target: np.ndarray, own_gram: np.ndarray, own_target: np.ndarray, length: float, k: int) -> np.ndarray:
    """Squared error on the held-out rows after 0, 1, ..., k picks."""
    errors = np.full(k + 1, length)
    for t in range(1, k + 1):
        if t > len(order):
            errors[t] = errors[t - 1]
            continue
        s = order[:t]
        a, scale = gram[np.ix_(s, s)], np.sqrt(gram[s, s])
        fit = np.linalg.solve(a / np.outer(scale, scale), target[s] / scale[:, None]) / scale[:, None]
        errors[t] = length - 2 * (fit * own_target[s]).sum() + (fit * (own_gram[np.ix_(s, s)] @ fit)).sum()
    return errors


def _errors_of_data_set(k: int, folds: int, keys: list[str]):
    def errors(sums: pd.DataFrame, picks: pd.DataFrame) -> pd.DataFrame:
        if sums.empty:
            return pd.DataFrame({**{x: [] for x in keys}, "t": [], "squared": []})
        ids = np.unique(picks["feature_id"]) if len(picks) else np.zeros(0, int)
        columns = int(max(-sums["j"].min(), 1))
        gram = np.zeros((folds, len(ids), len(ids)))
        target = np.zeros((folds, len(ids), columns))
        lengths = np.zeros(folds)
        fold, i, j, product = (sums[c].to_numpy() for c in ("fold", "i", "j", "product"))
        pair, response, own = j > 0, j < 0, i == 0
        gram[fold[pair], np.searchsorted(ids, i[pair]), np.searchsorted(ids, j[pair])] = product[pair]
        target[fold[response], np.searchsorted(ids, i[response]), -j[response] - 1] = product[response]
        lengths[fold[own]] = product[own]
        total = np.zeros(k + 1)
        for h in range(folds):
            others = np.arange(folds) != h
            mine = picks[picks[HELD_OUT] == h].sort_values("step")
            order = np.searchsorted(ids, mine["feature_id"]).tolist()
            total += _held_out_errors(order, gram[others].sum(0), target[others].sum(0), gram[h], target[h], lengths[h], k)
        return pd.DataFrame({**{x: [sums[x].iloc[0]] * (k + 1) for x in keys}, "t": np.arange(k + 1), "squared": total})

    return errors


def cross_validate(
    rows: DataFrame, k: int = 20, folds: int = 5, seed: int = 11, keys: Sequence[str] = ("dataset_id",)
) -> tuple[DataFrame, DataFrame]:
    """Held-out error of selections of 0 to ``k`` features, and the picks of every fold.

    ``rows``: labelled instances with ``keys``, ``row_id``, ``label`` and
    ``features``. A row's fold follows from a seeded hash of its id. The class
    response is that of all rows. Returns ``(keys, t, error, is_best)`` and
    ``(keys, held_out, step, feature_id, score)``. ``error`` is the squared error
    of all held-out rows relative to predicting nothing; ``is_best`` marks the
    lowest one (rounded to 9 decimals), the smallest ``t`` of equal ones. Data
    sets with fewer than two classes give no rows.
    """
    keys = list(keys)
    fold = (seeded_unit_hash(seed, F.col("row_id")) % folds).cast("int")
    rows = rows.select(*keys, "label", "features", fold.alias("fold")).persist()
    try:
        responses = stats.broadcast_if_small(stats.response_table(rows, keys))
        state = cut_lineage(training_state(rows, responses, folds, keys))
        problem = [*keys, HELD_OUT]
        typed = state.select(*problem)
        picked, last = sel.run_selection(rows, state, k, problem, compute_gram=training_gram(folds))
        last.unpersist()
        picks = rows.sparkSession.createDataFrame(picked, sel.picks_schema(typed, problem))
        multi = responses.where(F.col("n_classes") >= 2)
        sums = cut_lineage(selected_sums(rows, multi, picks, keys), "fold-sums")
    finally:
        rows.unpersist()
    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in typed.schema.fields if f.name in keys)
    # A data set has at most folds * (k * folds) squared sums.
    squared = sums.groupBy(*keys).cogroup(picks.groupBy(*keys)).applyInPandas(
        _errors_of_data_set(k, folds, keys), f"{types}, t int, squared double"
    )
    classes = multi.select(*keys, "n_classes").distinct()
    errors = cut_lineage(
        squared.join(classes, keys).select(*keys, "t", (F.col("squared") / (F.col("n_classes") - 1)).alias("error")), "fold-errors"
    )
    best = errors.groupBy(*keys).agg(F.min(F.struct(F.round("error", 9), "t"))["t"].alias("_best"))
    return errors.join(best, keys).select(*keys, "t", "error", (F.col("t") == F.col("_best")).alias("is_best")), picks
