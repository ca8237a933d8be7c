"""MLlib estimators and evaluators that wrap the library's models and metrics for custom pipelines and tuning.

They use MLlib params and can be saved and loaded on their own or as part of a ``Pipeline`` or
``CrossValidator``. When a tuner fits several candidates with one estimator, all of them are trained in the
same passes over the data.
"""

from __future__ import annotations

import base64
from abc import abstractmethod
from collections.abc import Iterator, Sequence
from typing import Any, ClassVar

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasLabelCol,
    HasPredictionCol,
    HasProbabilityCol,
    HasSeed,
)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable, MLWriter
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickfold.functions import metrics
from tickfold.functions.columns import finite_or_null
from tickfold.kernels.network import NetworkSettings
from tickfold.models.dataset import Dataset
from tickfold.models.network import NetworkModel, NetworkSearch
from tickfold.models.saved import STORED_TYPES
from tickfold.models.search import BroadcastSearch, Grid
from tickfold.models.serial import from_bytes, to_bytes
from tickfold.models.svm import SvmSearch, SvmSettings
from tickfold.operators.grouped import matrix_to_arrow, arrow_to_matrix
from tickfold.runtime import materialize_step, release_step

_ERROR_METRICS = {"mae": metrics.mae, "mse": metrics.mse, "rmse": metrics.rmse}
_SCORE_METRICS = {"accuracy": metrics.accuracy, "r2": metrics.r2}
_BINARY_METRICS = ("precision", "recall", "f1", "f2")


def _make_param(name: str, doc: str, converter: Any = None) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class AggregateEvaluator(
    Evaluator,
    HasLabelCol,
    HasPredictionCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Evaluates predictions in one pass using any aggregate of ``label``, ``prediction`` or other columns.

    ``metric`` is a ``Column``, a SQL expression, or the name of a built-in metric: accuracy, precision,
    recall, f1, f2, r2, mae, mse or rmse. A null aggregate, for example on empty input, evaluates to NaN.
    """

    metric = _make_param(
        "metric", "a metric's name, or an aggregate as SQL or as a Column"
    )
    largerIsBetter = _make_param(
        "largerIsBetter",
        "whether a caller's own aggregate is a score",
        TypeConverters.toBoolean,
    )
    positiveLabel = _make_param(
        "positiveLabel",
        "the class that binary scores are about",
        TypeConverters.toFloat,
    )

    def __init__(self, **params: Any):
        super().__init__()
        self._setDefault(metric="f2", largerIsBetter=True, positiveLabel=1.0)._set(
            **params
        )

    def isLargerBetter(self) -> bool:
        return (
            self.getOrDefault(self.largerIsBetter)
            and self._text() not in _ERROR_METRICS
        )

    def write(self) -> MLWriter:
        if self._text() is None:
            raise ValueError(
                "a Column cannot be saved; give the metric by name or as SQL"
            )
        return super().write()

    def _text(self) -> str | None:
        return (
            metric
            if isinstance(metric := self.getOrDefault(self.metric), str)
            else None
        )

    def _aggregate(self) -> Column:
        if (metric := self._text()) is None:
            return self.getOrDefault(self.metric)
        if metric in _BINARY_METRICS:
            return getattr(
                metrics.ConfusionMatrix.tally(
                    positive_label=self.getOrDefault(self.positiveLabel)
                ),
                metric,
            )()
        return (
            (_ERROR_METRICS | _SCORE_METRICS)[metric]()
            if metric in _ERROR_METRICS | _SCORE_METRICS
            else F.expr(metric)
        )

    def _evaluate(self, dataset: DataFrame) -> float:
        eval_df = dataset.withColumns(
            {
                "label": F.col(self.getLabelCol()),
                "prediction": F.col(self.getPredictionCol()),
            }
        )
        (score,) = eval_df.agg(self._aggregate().cast("double")).first()
        return float("nan") if score is None else score


class _Stage(
    HasFeaturesCol,
    HasPredictionCol,
    HasProbabilityCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    def _features(self, dataset: DataFrame, expected_size: int | None = None) -> Column:
        """Cast the vector or array features column to ``array<double>``, replacing non-finite values with null.

        If ``expected_size`` is set, a row of any other length fails the job.
        """
        features_col = self.getFeaturesCol()
        values = (
            vector_to_array(features_col)
            if isinstance(dataset.schema[features_col].dataType, VectorUDT)
            else F.col(features_col)
        )
        values = F.transform(
            values.cast("array<double>"), lambda value: finite_or_null(value)
        )
        if expected_size is None:
            return values
        return F.when(F.size(values) == expected_size, values).otherwise(
            F.raise_error(f"{features_col} must have {expected_size} values")
        )


class FittedModel(Model, _Stage):
    """A fitted model, including its imputation and scaling, that adds a prediction column.

    Network classifiers also add a probability vector ordered by :attr:`classes`.
    """

    archive = _make_param(
        "archive",
        "the fitted model, as a NumPy archive in base 64",
        TypeConverters.toString,
    )

    @property
    def classes(self) -> np.ndarray | None:
        """The labels seen in training, in ascending order, or None for a regressor."""
        return self._fitted().side.classes

    def _fitted(self) -> Any:
        return from_bytes(
            base64.b64decode(self.getOrDefault(self.archive)), STORED_TYPES
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        model = self._fitted()
        prediction_col = self.getPredictionCol()

        @F.arrow_udf("array<double>")
        def predict_udf(features: pa.Array) -> pa.Array:
            prediction, probabilities = model.predict(
                model.side.standardised(arrow_to_matrix(features))
            )
            columns = (
                [prediction] if probabilities is None else [prediction, probabilities]
            )
            return matrix_to_arrow(np.column_stack(columns).astype(float))

        output_cols = {prediction_col: F.col(prediction_col)[0]}
        if isinstance(model, NetworkModel) and model.network.classifies:
            output_cols[self.getProbabilityCol()] = array_to_vector(
                F.slice(prediction_col, 2, len(model.side.classes))
            )
        return dataset.withColumn(
            prediction_col, predict_udf(self._features(dataset, len(model.side.mean)))
        ).withColumns(output_cols)


class _BaseEstimator(Estimator, _Stage, HasLabelCol, HasSeed):
    """Base estimator that trains on rows with a finite label, after imputing and standardising their features."""

    idCol = _make_param(
        "idCol",
        "unique row numbers, which make a fit blind to partitioning",
        TypeConverters.toString,
    )

    _classifies: ClassVar[bool] = True
    # The model family's default settings, and a mapping from setting name to MLlib param name.
    _defaults: ClassVar[Any]
    _settings: ClassVar[dict[str, str]]

    def __init__(self, **params: Any):
        super().__init__()
        defaults = {
            param: getattr(self._defaults, name)
            for name, param in self._settings.items()
        }
        self._setDefault(seed=42, idCol="", **defaults)._set(**params)

    @abstractmethod
    def _search(self, data: Dataset, grid: Grid) -> BroadcastSearch:
        """Create the grid search for this model family."""

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: Sequence[dict]
    ) -> Iterator[tuple[int, FittedModel]]:
        """Fit a model for each param map and return ``(index, model)`` pairs.

        Maps that differ only in model hyperparameters are trained in the same passes over the data.
        """
        candidate_groups, models = {}, {}
        for index, candidate in enumerate(map(self.copy, paramMaps)):
            grouping_params = (
                param
                for param in candidate.params
                if param.name not in self._settings.values()
            )
            candidate_groups.setdefault(
                tuple(map(candidate.getOrDefault, grouping_params)), {}
            )[index] = candidate
        for candidates in candidate_groups.values():
            first, *_ = candidates.values()
            models.update(
                zip(candidates, first._fit_together(dataset, list(candidates.values())))
            )
        return iter(sorted(models.items()))

    def _fit(self, dataset: DataFrame) -> FittedModel:
        return self._fit_together(dataset, [self])[0]

    def _fit_together(
        self, dataset: DataFrame, candidates: Sequence[_BaseEstimator]
    ) -> list[FittedModel]:
        label = finite_or_null(F.col(self.getLabelCol()).cast("double"))
        id_col = self.getOrDefault(self.idCol)
        labelled_df = dataset.where(label.isNotNull())
        if not (
            size_row := labelled_df.select(F.size(self._features(dataset))).first()
        ):
            raise ValueError("there are no rows to train on")
        if self._classifies:
            label = F.when(label % 1 == 0, label.cast("int")).otherwise(
                F.raise_error("classes must be whole numbers")
            )
        row_id = F.col(id_col) if id_col else F.monotonically_increasing_id()
        train_df = labelled_df.select(
            row_id, self._features(dataset, *size_row), label
        ).toDF("row_id", "features", "label")
        train_df = materialize_step(train_df)

        grid = [
            {
                name: [candidate.getOrDefault(param)]
                for name, param in self._settings.items()
            }
            for candidate in candidates
        ]
        models = self._search(
            Dataset.whole(train_df, *size_row, self._classifies, self.getSeed()), grid
        ).refit_all()
        release_step(train_df)
        archives = (base64.b64encode(to_bytes(model)).decode() for model in models)
        return [
            self._copyValues(FittedModel())._set(archive=archive)
            for archive in archives
        ]


class _NetworkEstimator(_BaseEstimator):
    hiddenLayers = _make_param(
        "hiddenLayers",
        "the number of units in each hidden layer",
        TypeConverters.toListInt,
    )
    activation = _make_param(
        "activation", "relu, tanh or logistic", TypeConverters.toString
    )
    solver = _make_param("solver", "adam or sgd", TypeConverters.toString)
    regParam = _make_param(
        "regParam",
        "the strength of the penalty on squared weights",
        TypeConverters.toFloat,
    )
    stepSize = _make_param(
        "stepSize",
        "the first learning rate, unless it is the solver's own",
        TypeConverters.toFloat,
    )
    maxIter = _make_param("maxIter", "the most epochs", TypeConverters.toInt)
    batchSize = _make_param(
        "batchSize", "the rows of a mini-batch", TypeConverters.toInt
    )
    earlyStopping = _make_param(
        "earlyStopping",
        "whether rows held aside set the epochs",
        TypeConverters.toBoolean,
    )

    _defaults = NetworkSettings()
    _settings = {
        "hidden": "hiddenLayers",
        "activation": "activation",
        "optimiser": "solver",
        "l2": "regParam",
        "learning_rate": "stepSize",
        "max_epochs": "maxIter",
        "batch_size": "batchSize",
        "early_stopping": "earlyStopping",
    }

    def _search(self, data: Dataset, grid: Grid) -> BroadcastSearch:
        return NetworkSearch(data, grid)


class NetworkClassifier(_NetworkEstimator):
    """A multilayer perceptron classifier with a softmax output; see :mod:`tickfold.models.network`."""


class NetworkRegressor(_NetworkEstimator):
    """A multilayer perceptron regressor with squared error loss; see :mod:`tickfold.models.network`."""

    _classifies = False


class KernelClassifier(_BaseEstimator):
    """A one-versus-rest kernel support vector classifier; see :mod:`tickfold.models.svm`."""

    cost = _make_param(
        "cost",
        "C, the price of a row's shortfall from the margin",
        TypeConverters.toFloat,
    )
    kernel = _make_param(
        "kernel", "linear, radial, polynomial or sigmoid", TypeConverters.toString
    )
    gamma = _make_param(
        "gamma", "the kernel's scale: auto or scale", TypeConverters.toString
    )
    degree = _make_param(
        "degree", "the degree of the polynomial kernel", TypeConverters.toInt
    )
    numLandmarks = _make_param(
        "numLandmarks",
        "how many rows the kernel is measured against",
        TypeConverters.toInt,
    )
    tol = _make_param(
        "tol",
        "the share by which the objective may miss its minimum",
        TypeConverters.toFloat,
    )

    _defaults = SvmSettings()
    _settings = {"C": "cost", "kernel": "kernel", "gamma": "gamma", "degree": "degree"}

    def __init__(self, **params: Any):
        super().__init__(**params)
        self._setDefault(numLandmarks=256, tol=5e-4)

    def _search(self, data: Dataset, grid: Grid) -> BroadcastSearch:
        return SvmSearch(
            data,
            grid,
            self.getOrDefault(self.numLandmarks),
            self.getOrDefault(self.tol),
        )
