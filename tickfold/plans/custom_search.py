"""Grid search for user-defined MLlib pipelines and metrics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    NaiveBayes,
)
from pyspark.ml.feature import Binarizer, PolynomialExpansion, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession

from tickfold.functions import metrics
from tickfold.functions.metrics import ConfusionMatrix
from tickfold.models.mllib import EstimatorSearch, FeatureScaler
from tickfold.models.search import Grid
from tickfold.plans import tuning
from tickfold.runtime import run_concurrently, create_local_df
from tickfold.sources.labelled import (
    GLYPHS,
    PROGRESSIONS,
    SCREENINGS,
    SPECIMENS,
    LabelledTable,
)
from tickfold.sources.store import Outputs

__all__ = ["custom_model_grid_search"]


@dataclass(frozen=True)
class Experiment:
    """Configuration for a user-defined grid search.

    Attributes:
        table: The labelled table to train on.
        estimator: Any MLlib estimator or pipeline that reads the table's feature columns and ``label``.
        grid: Candidate values keyed by any stage's ``Param``, or a list of such grids.
        metrics: Aggregate expressions over ``label``, ``prediction`` and the ``probability`` array, keyed by name.
        refit_on: The metric whose highest mean selects the best candidate. Defaults to the first metric.
    """

    name: str
    table: LabelledTable
    estimator: Estimator
    grid: Grid
    metrics: Mapping[str, Column]
    refit_on: str | None = None


def example_experiments() -> list[Experiment]:
    """Return one experiment per labelled table, each with a different kind of pipeline."""
    logistic = LogisticRegression(regParam=0.01, maxIter=20)
    tree = DecisionTreeClassifier(seed=1)
    polynomial = PolynomialExpansion(inputCol="scaled", outputCol="features")
    linear = LinearRegression(solver="normal")
    assembler = VectorAssembler(inputCols=list(GLYPHS.features), outputCol="pixels")
    binarizer = Binarizer(inputCol="pixels", outputCol="features")
    return [
        Experiment(
            "screening_threshold",
            SCREENINGS,
            Pipeline(stages=[FeatureScaler(SCREENINGS.features), logistic]),
            {logistic.threshold: [0.5, 0.3]},
            {"f2": ConfusionMatrix.tally().f2(), "accuracy": metrics.accuracy()},
        ),
        Experiment(
            "progression_interactions",
            PROGRESSIONS,
            Pipeline(
                stages=[
                    FeatureScaler(PROGRESSIONS.features, "scaled"),
                    polynomial,
                    linear,
                ]
            ),
            [
                {polynomial.degree: [1], linear.regParam: [0.01]},
                {polynomial.degree: [2], linear.regParam: [1.0]},
            ],
            {"r2": metrics.r2(), "mae": metrics.mae()},
        ),
        Experiment(
            "specimen_tree_depth",
            SPECIMENS,
            Pipeline(stages=[FeatureScaler(SPECIMENS.features), tree]),
            {tree.maxDepth: [2, 5]},
            {"accuracy": metrics.accuracy()},
        ),
        Experiment(
            "glyph_ink_level",
            GLYPHS,
            Pipeline(stages=[assembler, binarizer, NaiveBayes(modelType="bernoulli")]),
            {binarizer.threshold: [4.0, 8.0]},
            {"accuracy": metrics.accuracy()},
        ),
    ]


def custom_model_grid_search(
    spark: SparkSession,
    data_dir: str,
    *,
    experiments: Sequence[Experiment] | None = None,
    seed: int = 42,
    out_dir: str | None = None,
) -> DataFrame:
    """Cross-validate each experiment's candidates, refit the best and evaluate it on a 20% holdout set.

    Returns one row per experiment, candidate and metric with its mean ``cv_score`` and, for the best
    candidate, its ``test_score``. Preprocessing is part of the pipeline, so it is refitted on every
    fold. Writes ``search_scores`` and ``<experiment>_predictions``. ``experiments`` defaults
    to :func:`example_experiments`.
    """
    outputs = Outputs(spark, out_dir)

    def run_experiment(experiment: Experiment) -> list[tuple]:
        dataset = tuning.load_split_dataset(spark, data_dir, experiment.table, seed)
        search = EstimatorSearch(
            dataset, experiment.table.features, experiment.estimator, experiment.grid
        )
        search_result = search.tune(experiment.metrics, experiment.refit_on)
        predictions = outputs.write(
            f"{experiment.name}_predictions", search_result.predictions
        )
        test_scores = (
            predictions.where(tuning.is_test_row())
            .agg(*experiment.metrics.values())
            .first()
        )
        report = []
        for candidate, cv_scores in search_result.scores.iterrows():
            is_best = candidate == search_result.best
            candidate_fields = (
                experiment.name,
                experiment.table.name,
                candidate,
                cv_scores["params"],
                is_best,
            )
            for metric, test_score in zip(experiment.metrics, test_scores):
                report.append(
                    (
                        *candidate_fields,
                        metric,
                        cv_scores[metric],
                        test_score if is_best else None,
                    )
                )
        return report

    reports = run_concurrently(
        spark,
        run_experiment,
        example_experiments() if experiments is None else experiments,
    )
    schema = (
        "experiment string, dataset string, candidate int, params string, is_best boolean, "
        "metric string, cv_score double, test_score double"
    )
    return outputs.write(
        "search_scores",
        create_local_df(spark, [row for report in reports for row in report], schema),
    )
