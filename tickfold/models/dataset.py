"""Prepare a labelled table for training: train/test split, cross-validation folds and summary statistics."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickfold.operators.grouped import Group
from tickfold.operators.sampling import SplitSpec, collect_sample, count_rows_by_class
from tickfold.runtime import materialize_step
from tickfold.sources.labelled import LabelledTable

# Sentinel for the held-out fold when a model is fitted on all training rows.
NO_FOLD = -1
_LARGEST_SQUARABLE = 1e150


class TrainingStats(NamedTuple):
    """Statistics of the training rows outside ``fold``. Preprocessing is fitted on these rows only.

    ``scale`` is the population standard deviation after imputation, or 1 for a constant feature.
    ``n_varying`` is the number of non-constant features. ``classes`` is None for regression.
    """

    fold: int
    n_rows: int
    mean: np.ndarray
    scale: np.ndarray
    n_varying: int
    label_mean: float
    label_scale: float
    label_range: tuple[float, float]
    classes: np.ndarray | None

    def scalable(self) -> TrainingStats:
        """Return self, or raise ValueError if a column cannot be standardised because its squares overflow."""
        overflowed = np.flatnonzero(
            ~np.isfinite(
                [*(self.mean + self.scale), self.label_mean + self.label_scale]
            )
        )
        if len(overflowed):
            raise ValueError(
                f"values too large to standardise in columns {overflowed.tolist()}, the label being last"
            )
        return self

    def imputed(self, x: np.ndarray) -> np.ndarray:
        """Return the features with missing values replaced by the training means."""
        return np.where(np.isnan(x), self.mean, x)

    def standardised(self, x: np.ndarray) -> np.ndarray:
        """Return the imputed features as z-scores."""
        return self._standardise(np.array(x, float))

    def prepared(self, rows: Group | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return standardised features and one-hot or standardised targets for ``rows`` outside the held-out fold."""
        is_train = rows["fold"] != self.fold
        x = self._standardise(np.asarray(rows["features"][is_train], float))
        label = rows["label"][is_train, None]
        if self.classes is None:
            return x, (label - self.label_mean) / self.label_scale
        return x, (label == self.classes).astype(float)

    def _standardise(self, x: np.ndarray) -> np.ndarray:
        """Impute and scale in place, because copying a shard costs more than the arithmetic."""
        np.copyto(x, self.mean, where=np.isnan(x))
        x -= self.mean
        x /= self.scale
        return x


def get_class_probability(label: int, classes: np.ndarray) -> Column:
    """Return a scored row's ``probability`` for ``label``, or 0 if the label is not in the model's ``classes``."""
    if label in classes:
        return F.get("probability", classes.tolist().index(label))
    return F.when(F.col("probability").isNotNull(), 0.0)


@dataclass(frozen=True)
class Dataset:
    """Rows with ``row_id``, ``features``, ``label`` and ``fold``. Rows with a null fold are excluded from training.

    ``classes`` holds the sorted labels seen in training, or None for regression. ``table`` describes
    the source, so that a saved model can read new data with the same schema.
    """

    rows: DataFrame
    n_features: int
    classes: np.ndarray | None = None
    n_folds: int = 1
    seed: int = 42
    table: LabelledTable | None = None

    @classmethod
    def split(
        cls,
        df: DataFrame,
        n_features: int,
        classifies: bool,
        test_fraction: float = 0.2,
        n_folds: int = 5,
        seed: int = 42,
        keep_class_shares: bool = False,
    ) -> Dataset:
        """Hold out a random test set, assign folds by ``row_id`` (stratified for classification), and materialize."""
        df, train_counts = SplitSpec(
            test_fraction, n_folds, seed, keep_class_shares, classifies
        ).apply(df)
        classes = np.array(sorted(train_counts)) if classifies else None
        return cls(materialize_step(df), n_features, classes, n_folds, seed)

    @classmethod
    def whole(
        cls, df: DataFrame, n_features: int, classifies: bool, seed: int = 42
    ) -> Dataset:
        """Use every row for training."""
        classes = np.array(sorted(count_rows_by_class(df))) if classifies else None
        return cls(df.withColumn("fold", F.lit(0)), n_features, classes, seed=seed)

    @property
    def classifies(self) -> bool:
        """Whether the task is classification rather than regression."""
        return self.classes is not None

    @property
    def n_training_rows(self) -> int:
        """The number of rows in the training set."""
        return self.sides[NO_FOLD].n_rows

    def training_rows(self) -> DataFrame:
        """Return the training set: all rows with a non-null fold."""
        return self.rows.where(F.col("fold").isNotNull()).select(
            "row_id", "features", "label", "fold"
        )

    def chance_of(self, label: int) -> Column:
        """Return a scored row's ``probability`` for class ``label``."""
        return get_class_probability(label, self.classes)

    def sample(self, size: int) -> Group:
        """Collect a reproducible, shuffled random sample of at most ``size`` training rows."""
        return collect_sample(
            self.training_rows(), "row_id", self.n_training_rows, size, self.seed + 3
        )

    @cached_property
    def sides(self) -> dict[int, TrainingStats]:
        """Training statistics keyed by held-out fold, including :data:`NO_FOLD`, computed in a single pass."""
        moments = self._moments
        return {
            fold: self._side(fold, moments[moments["fold"] != fold])
            for fold in (NO_FOLD, *range(self.n_folds))
        }

    @property
    def n_known(self) -> np.ndarray:
        """The non-null count in the training set for each feature, followed by that of the label."""
        return np.bincount(
            self._moments["place"], self._moments["count"], self.n_features + 1
        )

    @cached_property
    def _moments(self) -> pd.DataFrame:
        values = F.concat("features", F.array(F.col("label").cast("double")))
        return (
            self.rows.where(F.col("fold").isNotNull())
            .select("fold", F.posexplode(values).alias("place", "value"))
            .where(F.col("value").isNotNull())
            .groupBy("fold", "place")
            .agg(
                *(
                    F.expr(f"{name}(value)").alias(name)
                    for name in ("count", "avg", "var_pop", "min", "max")
                )
            )
            .toArrow()
            .to_pandas()
            .sort_values(["place", "fold"])
        )

    def _side(self, fold: int, moments: pd.DataFrame) -> TrainingStats:
        """Merge per-fold moments into training statistics. The label is the last column."""
        col_idx = moments["place"]
        fold_count = moments["count"]
        fold_mean = moments["avg"]

        def merge(values: pd.Series, func: str) -> np.ndarray:
            return (
                values.groupby(col_idx)
                .agg(func)
                .reindex(range(self.n_features + 1), fill_value=0)
                .to_numpy(float)
            )

        count = merge(fold_count, "sum")
        low = merge(moments["min"], "min")
        high = merge(moments["max"], "max")
        mean = np.clip(
            merge(fold_count * fold_mean, "sum") / np.maximum(count, 1), low, high
        )
        sum_squares = merge(
            fold_count * (moments["var_pop"] + (fold_mean - mean[col_idx]) ** 2), "sum"
        )
        sum_squares[np.maximum(-low, high) > _LARGEST_SQUARABLE] = np.inf
        has_variance = (low < high) & (sum_squares > 0)
        scale = np.where(has_variance, np.sqrt(sum_squares / max(count[-1], 1)), 1.0)
        return TrainingStats(
            fold=fold,
            n_rows=int(count[-1]),
            mean=mean[:-1],
            scale=scale[:-1],
            n_varying=int(has_variance[:-1].sum()),
            label_mean=mean[-1],
            label_scale=scale[-1],
            label_range=(low[-1], high[-1]),
            classes=self.classes,
        )
