"""Cross-validation and grid search shared by all model families.

Each family trains all its candidates on all folds together, so the number of passes over the data
does not grow with the grid size. All metrics are then computed in one aggregation over the out-of-fold
predictions.
"""

from __future__ import annotations

import json
import logging
import math
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property
from itertools import product
from typing import Any, NamedTuple, Protocol

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickfold.models.dataset import NO_FOLD, Dataset, TrainingStats
from tickfold.operators.grouped import (
    Columns,
    Group,
    matrix_to_arrow,
    with_computed_columns,
)
from tickfold.runtime import PortableBroadcast, spread

_LOG = logging.getLogger(__name__)

# A mapping from each parameter to its values, or a sequence of such grids whose candidates are concatenated.
Grid = Mapping[Any, Sequence] | Sequence[Mapping[Any, Sequence]]


def expand_grid(grid: Grid) -> list[dict]:
    """Return the Cartesian product of each grid's values, with the last parameter varying fastest."""
    grids = [grid] if isinstance(grid, Mapping) else grid
    candidates = [
        dict(zip(subgrid, values))
        for subgrid in grids
        for values in product(*subgrid.values())
    ]
    if not candidates:
        raise ValueError("the grid has no candidate")
    return candidates


class Scorer(Protocol):
    """A fitted model with its preprocessing."""

    def score(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with ``features`` replaced by ``prediction`` and ``probability``.

        For probabilistic classifiers, ``probability`` has one entry per class in the dataset.
        """


class UntrainedScorer(NamedTuple):
    """Placeholder scorer used when there are too few rows for model selection."""

    classifies: bool

    def score(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with ``features`` replaced by null score columns."""
        null_cols = {
            col.name: F.lit(None).cast(col.dataType)
            for col in StructType.fromDDL(get_score_schema(*self))
        }
        return df.drop("features").withColumns(null_cols)


@dataclass(frozen=True)
class SearchResult:
    """The result of a search. With fewer training rows than folds, no candidate is selected and all scores are null.

    Attributes:
        scores: One row per ``candidate`` with its ``params`` and its mean fold score for each metric.
        best: The index of the best candidate in ``scores``.
        model: The best candidate, refitted on all training rows.
        rows: The rows of the dataset.
        fold_scores: The underlying :meth:`Search.fold_scores`, if the search was run with :meth:`Search.tune`.
    """

    scores: pd.DataFrame
    best: int | None
    model: Scorer
    rows: DataFrame
    fold_scores: pd.DataFrame = field(default_factory=pd.DataFrame)

    @cached_property
    def predictions(self) -> DataFrame:
        """Every row of the dataset, scored by the model."""
        return self.model.score(self.rows)

    @property
    def params(self) -> str | None:
        """The best candidate's parameters as JSON."""
        return None if self.best is None else self.scores["params"].iat[self.best]

    def best_params(self) -> Column:
        """Return the best candidate's parameters as a literal column."""
        return F.lit(self.params).cast("string")

    def best_score(self, metric: str) -> Column:
        """Return the best candidate's mean fold score as a literal column."""
        return score_literal(self.scores[metric].iat[self.best or 0])


def score_literal(score: float) -> Column:
    """Return a score as a literal column, converting NaN to null."""
    return F.lit(None if math.isnan(score) else float(score)).cast("double")


def find_best_index(scores: Sequence[float]) -> int:
    """Return the index of the highest score, taking the first on ties. NaN ranks last."""
    return int(np.argmax(np.nan_to_num(np.asarray(scores, float), nan=-np.inf)))


class Search(ABC):
    """Base class for a grid search over one model family on one dataset."""

    def __init__(self, data: Dataset, grid: Grid):
        self.data = data
        self.candidates = expand_grid(grid)

    @abstractmethod
    def out_of_fold(self) -> DataFrame:
        """Return the ``fold``, ``label`` and out-of-fold ``prediction`` for each ``candidate`` and training row."""

    @abstractmethod
    def fitted(self, candidate: int = 0, fold: int = NO_FOLD) -> Scorer:
        """Return a scorer for the candidate trained with ``fold`` held out."""

    def predictions(self, candidate: int = 0, fold: int = NO_FOLD) -> DataFrame:
        """Score all rows using the candidate trained with ``fold`` held out."""
        return self.fitted(candidate, fold).score(self.data.rows)

    def describe(self, candidate: int) -> str:
        """Return a candidate's parameters as JSON."""
        return json.dumps(self.candidates[candidate])

    def fold_scores(self, metrics: Mapping[str, Column]) -> pd.DataFrame:
        """Aggregate ``metrics`` and the fold size ``n_test`` by ``candidate`` and ``fold``."""
        if self.data.n_training_rows < self.data.n_folds:
            raise ValueError(
                f"cross-validation needs at least {self.data.n_folds} training rows"
            )
        metric_cols = (
            metric.cast("double").alias(name) for name, metric in metrics.items()
        )
        scores_df = (
            self.out_of_fold()
            .groupBy("candidate", "fold")
            .agg(F.count("*").alias("n_test"), *metric_cols)
        )
        return (
            scores_df.toArrow()
            .to_pandas()
            .sort_values(["candidate", "fold"], ignore_index=True)
        )

    def mean_scores(self, metrics: Mapping[str, Column]) -> pd.DataFrame:
        """Return the ``params`` and mean fold scores per ``candidate``. Scores are NaN if a fold would be empty."""
        return self._cross_validate(metrics)[0]

    def refit(self, means: pd.DataFrame, metric: str) -> SearchResult:
        """Refit the candidate with the highest ``metric`` in :meth:`mean_scores` on all training rows."""
        if self.data.n_training_rows < self.data.n_folds:
            return SearchResult(
                means, None, UntrainedScorer(self.data.classifies), self.data.rows
            )
        best = find_best_index(means[metric])
        _LOG.info(
            "best of %d candidates: %s, %s %g",
            len(means),
            self.describe(best),
            metric,
            means[metric][best],
        )
        return SearchResult(means, best, self.fitted(best), self.data.rows)

    def tune(
        self, metrics: Mapping[str, Column], refit_on: str | None = None
    ) -> SearchResult:
        """Cross-validate on all ``metrics`` and refit the best candidate by ``refit_on`` (default: first metric)."""
        refit_on = refit_on or next(iter(metrics))
        if refit_on not in metrics:
            raise ValueError(
                f"cannot refit on {refit_on!r}, which is not among the metrics"
            )
        means, fold_scores = self._cross_validate(metrics)
        return replace(self.refit(means, refit_on), fold_scores=fold_scores)

    def _cross_validate(
        self, metrics: Mapping[str, Column]
    ) -> tuple[pd.DataFrame, pd.DataFrame]:
        means = pd.DataFrame({"candidate": range(len(self.candidates))})
        means["params"] = means["candidate"].map(self.describe)
        if self.data.n_training_rows < self.data.n_folds:
            return means.assign(**dict.fromkeys(metrics, math.nan)), pd.DataFrame()
        fold_scores = self.fold_scores(metrics)
        totals = fold_scores.groupby("candidate")[list(metrics)].agg(math.fsum)
        return means.join(totals / fold_scores["fold"].nunique()), fold_scores

    def _side(self, fold: int) -> TrainingStats:
        if not self.data.sides[fold].n_rows:
            raise ValueError("there are no rows to train on")
        return self.data.sides[fold]


def get_score_schema(is_classifier: bool) -> str:
    """Return the DDL schema of the two columns that a :class:`Scorer` adds."""
    return (
        f"prediction {'int' if is_classifier else 'double'}, probability array<double>"
    )


def scores(prediction: np.ndarray, probability: np.ndarray | None) -> Columns:
    """Build the column values for :func:`get_score_schema`. Runs on executors."""
    return {
        "prediction": prediction,
        "probability": None if probability is None else matrix_to_arrow(probability),
    }


class BroadcastableModel(Protocol):
    """A fitted model that is small enough to broadcast."""

    side: TrainingStats

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray | None]:
        """Return predictions and, if available, class probabilities for features standardised with ``side``."""


class BroadcastScorer(NamedTuple):
    """Scores a DataFrame in batches with a :class:`BroadcastableModel`."""

    model: BroadcastableModel

    def score(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with ``features`` replaced by ``prediction`` and ``probability``."""
        model = self.model

        def score_batch(batch: Group) -> Columns:
            return scores(*model.predict(model.side.standardised(batch["features"])))

        return with_computed_columns(
            df,
            score_batch,
            get_score_schema(model.side.classes is not None),
            replacing=["features"],
        )


class FitSpec(NamedTuple):
    """One model to train: a candidate's parameters and the statistics of its training split."""

    params: dict
    side: TrainingStats


class BroadcastSearch(Search):
    """Search over models that can be broadcast because their size depends on their parameters, not on the data."""

    # Whether refitting every candidate during cross-validation is cheaper than extra passes for the best one.
    refit_alongside = False

    def __init__(self, data: Dataset, grid: Grid):
        super().__init__(data, grid)
        self._fitted: dict[tuple[int, int], BroadcastableModel] = {}

    @abstractmethod
    def _fit(self, specs: Sequence[FitSpec]) -> list[BroadcastableModel]:
        """Train all the models in the same passes over the data."""

    @staticmethod
    def _predictions(
        models: Sequence[BroadcastableModel], x: np.ndarray
    ) -> list[np.ndarray]:
        """Return the predictions of one fold's models for the same standardised rows. Runs on executors."""
        return [model.predict(x)[0] for model in models]

    def models(self, keys: Sequence[tuple[int, int]]) -> list[BroadcastableModel]:
        """Return the model for each (candidate, held-out fold) key, training and caching it on first use."""
        missing = [key for key in keys if key not in self._fitted]
        if missing:
            specs = [
                FitSpec(self.candidates[candidate], self._side(fold).scalable())
                for candidate, fold in missing
            ]
            self._fitted.update(zip(missing, self._fit(specs)))
        return [self._fitted[key] for key in keys]

    def refit_all(self) -> list[BroadcastableModel]:
        """Return every candidate's model, trained on all training rows."""
        return self.models(
            [(candidate, NO_FOLD) for candidate in range(len(self.candidates))]
        )

    def out_of_fold(self) -> DataFrame:
        candidates = range(len(self.candidates))
        folds = range(self.data.n_folds)
        predict = self._predictions
        self.models(
            list(
                product(
                    candidates, [*folds, NO_FOLD] if self.refit_alongside else folds
                )
            )
        )
        models_by_fold = PortableBroadcast(
            self.data.rows.sparkSession,
            [self.models([(c, fold) for c in candidates]) for fold in folds],
        )

        def predict_batch(batch: Group) -> Columns:
            predictions = np.empty((len(batch), len(candidates)))
            for fold in np.unique(batch["fold"]):
                models, fold_mask = models_by_fold.value[fold], batch["fold"] == fold
                x = models[0].side.standardised(batch["features"][fold_mask])
                unique_models = {id(model): model for model in models}
                predictions_by_id = dict(
                    zip(unique_models, predict(list(unique_models.values()), x))
                )
                predictions[fold_mask] = np.column_stack(
                    [predictions_by_id[id(model)] for model in models]
                )
            return {"predictions": matrix_to_arrow(predictions)}

        train_df = spread(self.data.training_rows().drop("row_id"))
        scored_df = with_computed_columns(
            train_df, predict_batch, "predictions array<double>", replacing=["features"]
        )
        return scored_df.select(
            "fold",
            "label",
            F.posexplode("predictions").alias("candidate", "prediction"),
        )

    def fitted(self, candidate: int = 0, fold: int = NO_FOLD) -> BroadcastScorer:
        return BroadcastScorer(*self.models([(candidate, fold)]))
