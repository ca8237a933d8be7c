"""MLlib pipelines: a persistable preprocessing stage and a grid search over any estimator."""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickfold.models.dataset import NO_FOLD, Dataset
from tickfold.models.search import Grid, Search
from tickfold.runtime import run_concurrently, materialize
from tickfold.sources.labelled import feature_array, expand_features
from tickfold.sources.tables import require_columns


class FeatureScaler(
    Estimator, HasInputCols, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Estimator that mean-imputes missing or non-finite values, standardises, and assembles a feature vector.

    Unlike the built-in MLlib stages, it uses the population standard deviation, centres constant
    columns without scaling them, and accepts all-null columns, using a mean of 0 for them.
    """

    def __init__(self, inputCols: Sequence[str] = (), outputCol: str = "features"):
        super().__init__()
        self._set(inputCols=list(inputCols), outputCol=outputCol)

    def _fit(self, dataset: DataFrame) -> FeatureScalerModel:
        columns = self.getInputCols()
        require_columns(dataset.columns, columns, "the training input")
        features_df = dataset.select(
            feature_array(columns).alias("features"), F.lit(0.0).alias("label")
        )
        stats = (
            Dataset.whole(features_df, len(columns), classifies=False)
            .sides[NO_FOLD]
            .scalable()
        )
        return FeatureScalerModel()._set(
            inputCols=columns,
            outputCol=self.getOutputCol(),
            means=stats.mean.tolist(),
            scales=stats.scale.tolist(),
        )


class FeatureScalerModel(
    Model, HasInputCols, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """A fitted :class:`FeatureScaler`. Raises if the input is missing a column it was trained on."""

    means = Param(
        Params._dummy(),
        "means",
        "the training mean of each input column",
        TypeConverters.toListFloat,
    )
    scales = Param(
        Params._dummy(),
        "scales",
        "the divisor of each input column",
        TypeConverters.toListFloat,
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset.columns, self.getInputCols(), "the input to score")
        means = F.lit(self.getOrDefault(self.means))
        scales = F.lit(self.getOrDefault(self.scales))
        scaled_features = F.transform(
            feature_array(self.getInputCols()),
            lambda value, i: F.coalesce((value - means[i]) / scales[i], F.lit(0.0)),
        )
        return dataset.withColumn(self.getOutputCol(), array_to_vector(scaled_features))


class FittedEstimator(NamedTuple):
    """A fitted MLlib ``model`` with its feature names and class labels. Persist the model with ``model.save``."""

    model: Model
    features: Sequence[str]
    classes: np.ndarray | None

    def score(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with ``features`` replaced by ``prediction`` and ``probability``."""
        scored_df = self.model.transform(expand_features(df, self.features))
        probability = (
            vector_to_array("probability")
            if "probability" in scored_df.columns
            else F.lit(None)
        )
        prediction = F.col("prediction").cast("double")
        if self.classes is not None:
            prediction = F.get(
                F.lit(self.classes.tolist()), prediction.cast("int")
            ).alias("prediction")
        passthrough_cols = df.drop("features").columns
        return scored_df.select(
            *passthrough_cols,
            prediction,
            probability.cast("array<double>").alias("probability"),
        )


class EstimatorSearch(Search):
    """Grid search over any MLlib estimator or pipeline, with the grid keyed by its ``Param`` objects.

    The estimator receives one double column per name in ``features`` plus a ``label``, and must add
    a ``prediction``. Class labels are indexed from 0, as MLlib requires. Each fit is a separate Spark
    job, and up to ``parallelism`` fits run concurrently.
    """

    def __init__(
        self,
        data: Dataset,
        features: Sequence[str],
        estimator: Estimator,
        grid: Grid,
        parallelism: int = 8,
    ):
        super().__init__(data, grid)
        self.estimator = estimator
        self.parallelism = parallelism
        self._features = features
        self._rows = materialize(expand_features(data.rows, features))

    def describe(self, candidate: int) -> str:
        return json.dumps(
            {param.name: value for param, value in self.candidates[candidate].items()},
            default=str,
        )

    def fit(self, candidate: int = 0, fold: int = NO_FOLD) -> Model:
        """Fit the candidate with ``fold`` held out."""
        train_df = self._rows.where(F.col("fold") != fold)
        if self.data.classifies:
            train_df = train_df.withColumn(
                "label", F.array_position(F.lit(self.data.classes), F.col("label")) - 1
            )
        return self.estimator.fit(train_df, self.candidates[candidate])

    def out_of_fold(self) -> DataFrame:
        def score_fold(pair: tuple[int, int]) -> DataFrame:
            candidate, fold = pair
            scored_df = self.fitted(candidate, fold).score(
                self.data.rows.where(F.col("fold") == fold)
            )
            return scored_df.withColumn("candidate", F.lit(candidate))

        pairs = product(range(len(self.candidates)), range(self.data.n_folds))
        return reduce(
            DataFrame.union,
            run_concurrently(
                self._rows.sparkSession, score_fold, pairs, self.parallelism
            ),
        )

    def fitted(self, candidate: int = 0, fold: int = NO_FOLD) -> FittedEstimator:
        return FittedEstimator(
            self.fit(candidate, fold), self._features, self.data.classes
        )
