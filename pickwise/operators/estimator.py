"""Forward selection as a ``pyspark.ml`` Estimator and Model.

``ForwardSelector(k=10).fit(rows)`` runs :func:`pickwise.operators.selection.forward_select`
and returns a :class:`ForwardSelectorModel` holding the picks; its
``transform`` projects rows onto their problem's picks, renumbered 1..t in
ascending original id. Both stages fit into a ``pyspark.ml.Pipeline``.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import DataFrame

from pickwise.operators.projection import project_per_problem
from pickwise.operators.selection import forward_select


class _SelectorParams(Params):
    k = Param(Params._dummy(), "k", "number of features to pick", typeConverter=TypeConverters.toInt)
    encoding = Param(
        Params._dummy(), "encoding", "response layout: centered or own_class", typeConverter=TypeConverters.toString
    )
    problemCols = Param(
        Params._dummy(), "problemCols", "columns naming one selection problem", typeConverter=TypeConverters.toListString
    )

    def __init__(self):
        super().__init__()
        self._setDefault(k=10, encoding="centered", problemCols=["dataset_id"])


class ForwardSelector(Estimator, _SelectorParams):
    """Estimator picking up to ``k`` features per problem (``label``, ``features`` columns)."""

    @keyword_only
    def __init__(self, *, k: int = 10, encoding: str = "centered", problemCols=None):
        super().__init__()
        kwargs = {key: v for key, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)

    def _fit(self, dataset: DataFrame) -> "ForwardSelectorModel":
        keys = self.getOrDefault(self.problemCols)
        picks = forward_select(
            dataset.select(*keys, "label", "features"),
            k=self.getOrDefault(self.k),
            keys=keys,
            encoding=self.getOrDefault(self.encoding),
        )
        model = ForwardSelectorModel(picks.cache(), keys)
        return self._copyValues(model)


class ForwardSelectorModel(Model, _SelectorParams):
    """The picks per problem; ``transform`` keeps only the picked features."""

    def __init__(self, picks: DataFrame | None = None, keys=None):
        super().__init__()
        self.picks = picks
        self.keys = list(keys or ["dataset_id"])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return project_per_problem(dataset, self.picks, self.keys)
