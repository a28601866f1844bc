"""The optimum of a linear SVM, found by cutting planes with a proven gap.

The mean hinge loss is convex: its value and slope at any weights give a plane
that lies below it everywhere. Each step is one Spark job over all rows, which
adds planes at the current weights. The driver then finds the minimum of the
planes plus the penalty, a small problem. That minimum bounds the true one from
below, so training knows how far it is from the optimum, and stops when it is near.

The rows of a model are dealt over :data:`PARTS` parts with planes of their own,
which takes far fewer steps than planes for all rows together.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from pickwise.operators.linear import ModelSet

PARTS = 8
# Steps after which a plane that does not touch the minimum is forgotten.
IDLE_STEPS = 10


class Planes:
    """Planes below the loss of one model, and the minimum of their sum with the penalty.

    ``share`` holds the share of the rows in each part. The minimum is found in the
    dual: each part spreads its share over its planes.
    """

    def __init__(self, size: int, share: np.ndarray, reg: float):
        self.share, self.reg = share, reg
        # The slopes as cells: plane, feature and value.
        self.plane, self.slot, self.value = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        self.height = np.zeros(0)
        self.part, self.idle = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.dual, self.products = np.zeros(0), np.zeros((0, 0))
        self.weights, self.best = np.zeros(size), np.zeros(size)
        self.objective, self.bound = np.inf, 0.0

    def add(self, slope: np.ndarray, height: np.ndarray, loss: float) -> None:
        """Add one plane per part, ``height - slope.w``, taken where the mean loss is ``loss``."""
        value = loss + self.reg / 2 * self.weights @ self.weights
        if value < self.objective:
            self.objective, self.best = value, self.weights
        plane, slot = np.nonzero(slope)
        self.plane = np.append(self.plane, plane + len(self.height))
        self.slot, self.value = np.append(self.slot, slot), np.append(self.value, slope[plane, slot])
        planes, old = len(self.height) + len(height), len(self.height)
        new = np.stack([np.bincount(self.plane, self.value * row[self.slot], planes) for row in slope]) / self.reg
        self.products = np.block([[self.products, new[:, :old].T], [new]])
        self.dual = np.append(self.dual, np.zeros(len(height)) if len(self.dual) else self.share)
        self.height = np.append(self.height, height)
        self.part = np.append(self.part, np.arange(len(height)))
        self.idle = np.append(self.idle, np.zeros(len(height), np.int64))

    def solve(self, gap: float) -> None:
        """Move to the minimum of the planes, up to a tenth of the current gap or of ``gap``."""
        near = max(gap * self.objective, self.objective - self.bound) / 10
        products, diagonal, dual = self.products, np.diag(self.products), self.dual
        slack = self.height - products @ dual
        while True:
            top = np.full(len(self.share), -np.inf)
            np.maximum.at(top, self.part, slack)
            low = np.full(len(self.share), np.inf)
            np.minimum.at(low, self.part, np.where(dual > 0, slack, np.inf))
            if self.share @ top - slack @ dual <= near:
                break
            inside = self.part == np.argmax(top - low)
            up = int(np.argmax(np.where(inside, slack, -np.inf)))
            rise = slack[up] - slack
            curve = np.maximum(products[up, up] + diagonal - 2 * products[up], 1e-12)
            down = int(np.argmax(np.where(inside & (dual > 0) & (rise > 0), rise**2 / curve, -1.0)))
            move = min(dual[down], rise[down] / curve[down])
            dual[up] += move
            dual[down] -= move
            slack -= move * (products[up] - products[down])
        self.weights = np.bincount(self.slot, self.value * dual[self.plane], len(self.best)) / self.reg
        self.bound = max(self.bound, self.height @ dual - self.reg / 2 * self.weights @ self.weights)
        self.idle = np.where(dual > 0, 0, self.idle + 1)
        keep = self.idle < IDLE_STEPS
        cells = keep[self.plane]
        self.plane = (np.cumsum(keep) - 1)[self.plane[cells]]
        self.slot, self.value = self.slot[cells], self.value[cells]
        self.height, self.part, self.idle = self.height[keep], self.part[keep], self.idle[keep]
        self.dual, self.products = dual[keep], products[np.ix_(keep, keep)]


def fit_linear_svm(models: ModelSet, reg: float = 0.01, gap: float = 1e-3) -> dict:
    """Weights minimising ``mean(max(0, 1 - y w.x)) + reg/2 |w|^2`` per model.

    Returns ``{key: (weights, objective, bound)}``: the minimum lies between
    ``bound`` and ``objective``, which differ by ``gap`` times the objective at most.
    """
    part = F.pmod(F.xxhash64("y", "features"), F.lit(PARTS)).alias("part")
    rows = models.rows.select(F.col("_mid").alias("model"), part, "y", "features")
    parts = ModelSet(rows, ["model", "part"], n_classes=2)
    planes = {}
    for key in models.order:
        sizes = np.array([parts.n.get((models.mid[key], p), 0) for p in range(PARTS)])
        planes[key] = Planes(models.dim[key], sizes / sizes.sum(), reg)
    active = dict(planes)
    while active:
        points = {(m, p): active[models.order[m]].weights[: parts.dim[m, p]] for m, p in parts.order if models.order[m] in active}
        sums = parts.hinge_sums(points)
        for key, model in list(active.items()):
            slope, height, loss = np.zeros((PARTS, models.dim[key])), np.zeros(PARTS), 0.0
            for p in range(PARTS):
                at = (models.mid[key], p)
                if at in sums:
                    gradient, inside, part_loss = sums[at]
                    slope[p, : len(gradient)] = gradient / parts.n[at]
                    height[p] = inside / parts.n[at]
                    loss += part_loss / models.n[key]
            model.add(slope, height, loss)
            if model.objective - model.bound > gap * model.objective:
                model.solve(gap)
            if model.objective - model.bound <= gap * model.objective:
                del active[key]
    parts.unpersist()
    return {key: (model.best, model.objective, model.bound) for key, model in planes.items()}
