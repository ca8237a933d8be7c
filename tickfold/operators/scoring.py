"""Evaluation metrics for predictions, grouped by ``keys`` or computed over the whole table if there are none.

Rows are partially aggregated into counts or sums on the map side, so one huge group costs no more
than many small ones.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickfold.functions import metrics
from tickfold.functions.columns import ratio_or_zero
from tickfold.functions.metrics import ConfusionMatrix

_REPORT_SCORES = ("precision_score", "recall_score", "f1")


def compute_binary_scores(
    predictions: DataFrame, keys: Sequence[str] = (), positive_label: int = 1
) -> DataFrame:
    """Compute precision, recall, accuracy, F1, F2 and the fractions predicted up (positive) and down."""
    counts = ConfusionMatrix.tally(positive_label=positive_label)
    return predictions.groupBy(*keys).agg(
        F.count("*").alias("n_calls"),
        counts.precision().alias("precision_score"),
        counts.recall().alias("recall_score"),
        counts.accuracy().alias("accuracy"),
        counts.f1().alias("f1"),
        counts.f2().alias("f2"),
        ratio_or_zero(counts.tp + counts.fp, counts.total()).alias("up_share"),
        ratio_or_zero(counts.tn + counts.fn, counts.total()).alias("down_share"),
    )


def compute_regression_scores(
    predictions: DataFrame,
    keys: Sequence[str] = (),
    *extra_aggs: Column,
    label: str = "label",
) -> DataFrame:
    """Compute the row count, MAE, MSE, RMSE and R2, followed by the aggregates in ``extra_aggs``."""
    return predictions.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        metrics.mae(label).alias("mae"),
        metrics.mse(label).alias("mse"),
        metrics.rmse(label).alias("rmse"),
        metrics.r2(label).alias("r2"),
        *extra_aggs,
    )


def _aggregate_confusion_cells(
    predictions: DataFrame, keys: Sequence[str], classes: Sequence[int]
) -> DataFrame:
    """Aggregate each group's nonzero confusion matrix ``cells`` and its observed and declared ``classes``."""
    counts_df = predictions.groupBy(*keys, "label", "prediction").agg(
        F.count("*").alias("n")
    )
    all_classes = F.concat(
        "cells.label", "cells.prediction", F.lit(list(classes)).cast("array<int>")
    )
    return (
        counts_df.groupBy(*keys)
        .agg(F.collect_list(F.struct("label", "prediction", "n")).alias("cells"))
        .withColumn("classes", F.array_distinct(all_classes))
    )


def _count_cells(predicate: Callable[[Column], Column]) -> Column:
    return F.aggregate(
        F.filter("cells", predicate),
        F.lit(0).cast("bigint"),
        lambda total, cell: total + cell["n"],
    )


def confusion_matrix(
    predictions: DataFrame, keys: Sequence[str] = (), classes: Sequence[int] = ()
) -> DataFrame:
    """Return ``n_rows`` for every pair of true and predicted classes, including zero counts."""
    per_label_df = (
        _aggregate_confusion_cells(predictions, keys, classes)
        .withColumn("label", F.explode("classes"))
        .withColumn(
            "cells", F.filter("cells", lambda cell: cell["label"] == F.col("label"))
        )
    )
    n_rows = _count_cells(lambda cell: cell["prediction"] == F.col("prediction"))
    return per_label_df.withColumn("prediction", F.explode("classes")).select(
        *keys, "label", "prediction", n_rows.alias("n_rows")
    )


def classification_report(
    predictions: DataFrame, keys: Sequence[str] = (), classes: Sequence[int] = ()
) -> DataFrame:
    """Compute precision, recall, F1 and support per class, followed by 'accuracy', 'macro' and 'weighted' rows.

    A declared class that never occurs as a label or prediction gets a row of zeros and is excluded
    from the macro average.
    """
    class_col = F.col("class")
    true_positives = F.col("hits")
    support = F.col("support")
    predicted = F.col("predicted")
    per_class_df = (
        _aggregate_confusion_cells(predictions, keys, classes)
        .withColumn("class", F.explode("classes"))
        .select(
            *keys,
            "class",
            _count_cells(
                lambda cell: (cell["label"] == class_col)
                & (cell["prediction"] == class_col)
            ).alias("hits"),
            _count_cells(lambda cell: cell["label"] == class_col).alias("support"),
            _count_cells(lambda cell: cell["prediction"] == class_col).alias(
                "predicted"
            ),
        )
    )
    scores = [
        ratio_or_zero(true_positives, denom)
        for denom in (predicted, support, (support + predicted) / 2)
    ]

    def build_row(
        name: Column, values: Sequence[Column], row_support: Column
    ) -> Column:
        fields = (value.alias(score) for score, value in zip(_REPORT_SCORES, values))
        return F.struct(
            name.alias("report_line"), *fields, row_support.alias("support")
        )

    total = F.sum(support)
    summary = F.array(
        build_row(
            F.lit("accuracy"),
            [ratio_or_zero(F.sum(true_positives), total)] * len(scores),
            total,
        ),
        build_row(
            F.lit("macro"),
            [F.avg(F.when(support + predicted > 0, score)) for score in scores],
            total,
        ),
        build_row(
            F.lit("weighted"),
            [ratio_or_zero(F.sum(score * support), total) for score in scores],
            total,
        ),
    )
    report_rows = F.concat(
        F.collect_list(build_row(class_col.cast("string"), scores, support)), summary
    )
    return (
        per_class_df.groupBy(*keys)
        .agg(report_rows.alias("lines"))
        .select(*keys, F.inline("lines"))
    )


def search_thresholds(
    df: DataFrame,
    keys: Sequence[str],
    probability_column: str,
    threshold_pcts: Sequence[int],
    metric: Callable[[ConfusionMatrix], Column],
    metric_name: str,
) -> DataFrame:
    """Score each decision threshold and flag the best by ``metric``, breaking ties by lowest threshold.

    Rows are pre-aggregated by the number of thresholds they meet before being exploded per threshold.
    """
    thresholds = F.lit(sorted(set(threshold_pcts)))
    n_thresholds_met = F.size(
        F.filter(thresholds, lambda percent: F.col(probability_column) >= percent / 100)
    )
    counts_df = df.groupBy(*keys, "label", n_thresholds_met.alias("reached")).count()
    counts = ConfusionMatrix.tally(
        prediction=(F.col("step") < F.col("reached")).cast("int"), weight="count"
    )
    scores_df = (
        counts_df.select("*", F.posexplode(thresholds).alias("step", "threshold_pct"))
        .groupBy(*keys, "threshold_pct")
        .agg(
            (counts.tp + counts.fp).alias("n_up"),
            counts.precision().alias("precision_score"),
            counts.recall().alias("recall_score"),
            metric(counts).alias(metric_name),
        )
    )
    rank_window = Window.partitionBy(*keys).orderBy(
        F.desc(metric_name), "threshold_pct"
    )
    return scores_df.withColumn("is_best", F.row_number().over(rank_window) == 1)
