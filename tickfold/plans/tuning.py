"""Shared helpers for regression and classification jobs: default hyperparameter grids, splitting and reporting."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import replace
from types import MappingProxyType

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfold.functions import metrics
from tickfold.models.dataset import Dataset
from tickfold.models.saved import SavedModel
from tickfold.models.search import (
    Search,
    SearchResult,
    UntrainedScorer,
    find_best_index,
)
from tickfold.operators import scoring
from tickfold.sources.labelled import LabelledTable
from tickfold.sources.store import Outputs

# Default hyperparameter grids for the random forest and neural network searches.
FOREST_GRID = MappingProxyType(
    {
        "n_trees": (50, 100, 200),
        "max_depth": (None, 5, 10),
        "min_split": (2, 5, 10),
        "min_leaf": (1, 2, 4),
        "max_features": ("sqrt", "log2"),
        "bootstrap": (True, False),
    }
)
NETWORK_GRID = MappingProxyType(
    {
        "hidden": ((50,), (100,), (50, 50), (33, 33, 34)),
        "activation": ("relu", "tanh", "logistic"),
        "optimiser": ("adam", "sgd"),
        "l2": (0.0001, 0.001, 0.01),
        "max_epochs": (400,),
    }
)


def load_full_dataset(
    spark: SparkSession, data_dir: str, table: LabelledTable
) -> Dataset:
    """Load all of a table's valid rows as training data."""
    return Dataset.whole(
        table.accepted(spark, data_dir), len(table.features), table.has_classes
    )


def load_split_dataset(
    spark: SparkSession,
    data_dir: str,
    table: LabelledTable,
    seed: int,
    stratify: bool = False,
) -> Dataset:
    """Load a table's valid rows, holding out a random 20% for testing and splitting the rest into five folds."""
    valid_rows = table.accepted(spark, data_dir)
    data = Dataset.split(
        valid_rows,
        len(table.features),
        table.has_classes,
        seed=seed,
        keep_class_shares=stratify,
    )
    return replace(data, table=table)


def iter_named_coefficients(
    table: LabelledTable, coefficients: np.ndarray
) -> Iterator[tuple[str, float]]:
    """Iterate over a linear model's (feature name, coefficient) pairs, ending with 'intercept'."""
    return zip((*table.features, "intercept"), coefficients.ravel().tolist())


def is_test_row() -> Column:
    """Return a predicate that matches rows in the held-out test set."""
    return F.col("split") == "test"


def get_best_candidate_columns(result: SearchResult, metric: str) -> list[Column]:
    """Return the ``best_params`` and ``cv_score`` columns for the best candidate."""
    return [
        result.best_params().alias("best_params"),
        result.best_score(metric).alias("cv_score"),
    ]


def store_search_results(
    search: Search, result: SearchResult, predictions: DataFrame, outputs: Outputs
) -> DataFrame:
    """Write the best ``model``, the ``predictions``, their test reports and ``search_scores``; return the predictions.

    In ``search_scores``, ``best_<metric>`` flags the best candidate for each metric.
    """
    SavedModel(result.model, result.params, search.data.table).save(
        outputs.spark, f"{outputs.folder}/model"
    )
    scores = result.scores
    metric_names = scores.columns.drop(["candidate", "params"])
    flags = {
        f"best_{name}": (scores.index == find_best_index(scores[name]))
        & scores[name].notna()
        for name in metric_names
    }
    return store_predictions(
        predictions,
        outputs,
        search_scores=from_pandas(outputs.spark, scores.assign(**flags)),
    )


def score_with_best_fold(
    search: Search, metric_name: str, metric: Column, outputs: Outputs
) -> DataFrame:
    """Score all rows with the best fold's model, breaking ties by lowest fold index, and write the reports.

    If there are fewer training rows than folds, no fold is selected and all scores and predictions are null.
    """
    data = search.data
    if data.n_training_rows < data.n_folds:
        fold_sizes = [
            data.rows.where(F.col("fold") == fold).count()
            for fold in range(data.n_folds)
        ]
        scores = pd.DataFrame(
            {
                "fold": pd.array(range(data.n_folds), "int32"),
                "n_test": fold_sizes,
                metric_name: math.nan,
            }
        )
        best_fold = None
        best_score = None
        scored = UntrainedScorer(data.classifies).score(data.rows)
    else:
        scores = search.fold_scores({metric_name: metric}).drop(columns="candidate")
        best_fold = find_best_index(scores[metric_name])
        best_score = float(scores[metric_name].iat[best_fold])
        scored = search.predictions(fold=best_fold)
    predictions = scored.select(
        "row_id",
        "label",
        "split",
        "fold",
        F.lit(best_fold).cast("int").alias("best_fold"),
        F.lit(best_score).cast("double").alias(f"fold_{metric_name}"),
        "prediction",
    )
    return store_predictions(
        predictions, outputs, fold_scores=from_pandas(outputs.spark, scores)
    )


def store_predictions(
    predictions: DataFrame, outputs: Outputs, **tables: DataFrame
) -> DataFrame:
    """Write ``predictions``, their test set reports and any additional ``tables``; return the predictions.

    The reports are ``test_scores`` and, for classifiers, ``classification_report`` and ``confusion_matrix``.
    """
    predictions = outputs.write("predictions", predictions)
    test_rows = predictions.where(is_test_row())
    if dict(predictions.dtypes)["prediction"] == "double":
        tables["test_scores"] = scoring.compute_regression_scores(test_rows)
    else:
        tables["test_scores"] = test_rows.agg(
            F.count("*").alias("n_rows"), metrics.accuracy().alias("accuracy")
        )
        tables["classification_report"] = scoring.classification_report(test_rows)
        tables["confusion_matrix"] = scoring.confusion_matrix(test_rows)
    outputs.write_all(**tables)
    return predictions


def from_pandas(spark: SparkSession, pdf: pd.DataFrame) -> DataFrame:
    """Convert a small pandas DataFrame to a single-partition Spark DataFrame, replacing NaN with null."""
    return spark.createDataFrame(
        pa.Table.from_pandas(pdf, preserve_index=False)
    ).coalesce(1)
