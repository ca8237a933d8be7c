"""Model metrics as aggregate columns, so one pass scores every symbol, fold and candidate.

Metrics read the ``label`` and ``prediction`` columns by default.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickfold.functions.columns import as_column, ratio_or_zero


class ConfusionMatrix(NamedTuple):
    """Binary confusion matrix counts and the metrics derived from them."""

    tp: Column
    fp: Column
    fn: Column
    tn: Column

    @classmethod
    def tally(
        cls,
        label: Column | str = "label",
        prediction: Column | str = "prediction",
        positive_label: int = 1,
        weight: str | None = None,
    ) -> ConfusionMatrix:
        """Aggregate the four counts, weighting each row by the ``weight`` column if given."""
        is_pos = as_column(label) == positive_label
        predicted_pos = as_column(prediction) == positive_label
        row_weight = F.col(weight) if weight else F.lit(1)
        conditions = (
            is_pos & predicted_pos,
            ~is_pos & predicted_pos,
            is_pos & ~predicted_pos,
            ~is_pos & ~predicted_pos,
        )
        return cls(
            *(
                F.sum(F.when(condition, row_weight).otherwise(0))
                for condition in conditions
            )
        )

    def total(self) -> Column:
        """Return the total number of samples."""
        return self.tp + self.fp + self.fn + self.tn

    def precision(self) -> Column:
        """Return the fraction of predicted positives that are true positives."""
        return ratio_or_zero(self.tp, self.tp + self.fp)

    def recall(self) -> Column:
        """Return the fraction of actual positives that are predicted positive."""
        return ratio_or_zero(self.tp, self.tp + self.fn)

    def accuracy(self) -> Column:
        """Return the fraction of correct predictions."""
        return ratio_or_zero(self.tp + self.tn, self.total())

    def f_beta(self, beta: float) -> Column:
        """Return the F-beta score, the harmonic mean that weights recall ``beta`` times as much as precision."""
        weighted_tp = (1 + beta**2) * self.tp
        return ratio_or_zero(weighted_tp, weighted_tp + beta**2 * self.fn + self.fp)

    def f1(self) -> Column:
        """Return the F1 score, which weights precision and recall equally."""
        return self.f_beta(1)

    def f2(self) -> Column:
        """Return the F2 score, for use when false negatives cost more than false positives."""
        return self.f_beta(2)


def accuracy(label: str = "label", prediction: str = "prediction") -> Column:
    """Return the fraction of correct predictions, for any number of classes."""
    return F.avg((F.col(label) == F.col(prediction)).cast("double"))


def mae(label: str = "label", prediction: str = "prediction") -> Column:
    """Return the mean absolute error."""
    return F.avg(F.abs(F.col(prediction) - F.col(label)))


def mse(label: str = "label", prediction: str = "prediction") -> Column:
    """Return the mean squared error."""
    error = F.col(prediction) - F.col(label)
    return F.avg(error * error)


def rmse(label: str = "label", prediction: str = "prediction") -> Column:
    """Return the root mean squared error."""
    return F.sqrt(mse(label, prediction))


def r2(label: str = "label", prediction: str = "prediction") -> Column:
    """Return the coefficient of determination. Constant labels score 1 if predicted exactly, else 0."""
    error = mse(label, prediction)
    score = 1 - F.try_divide(error, F.var_pop(label))
    return F.when(F.min(label) == F.max(label), (error == 0).cast("double")).otherwise(
        score
    )
