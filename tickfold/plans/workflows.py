"""Run user-defined MLlib workflows that combine this library's estimators and evaluators with Spark's."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.evaluation import (
    Evaluator,
    MulticlassClassificationEvaluator,
    RegressionEvaluator,
)
from pyspark.ml.feature import PCA, SQLTransformer, VectorAssembler
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfold.functions.columns import finite_or_null
from tickfold.models.estimators import (
    AggregateEvaluator,
    KernelClassifier,
    NetworkClassifier,
    NetworkRegressor,
)
from tickfold.models.search import expand_grid, find_best_index, score_literal
from tickfold.operators.sampling import SplitSpec
from tickfold.runtime import cached, run_concurrently, materialize_step
from tickfold.sources.labelled import (
    GLYPHS,
    PROGRESSIONS,
    SCREENINGS,
    LabelledTable,
    expand_features,
)
from tickfold.sources.store import Outputs

__all__ = ["learners_in_caller_workflow"]


class Workflow(NamedTuple):
    """Preprocessing stages that build ``features`` from a table's columns, plus an estimator and its parameter grid.

    ``columns`` lists the preprocessed columns that the estimator and evaluator read. Only those are kept during tuning.
    """

    table: LabelledTable
    preparation: Sequence[Estimator | Transformer]
    learner: Estimator
    grid: Mapping[str, Sequence]
    evaluator: Evaluator
    columns: Sequence[str] | None = None


class _CachedCrossValidator(CrossValidator):
    """A CrossValidator that caches its input once. Spark would otherwise preprocess all rows again for every fold."""

    def __init__(self, workflow: Workflow, param_maps: list[dict], n_folds: int):
        cv_params = {
            "estimator": workflow.learner,
            "estimatorParamMaps": param_maps,
            "evaluator": workflow.evaluator,
        }
        super().__init__(
            **cv_params, numFolds=n_folds, foldCol="fold", parallelism=len(param_maps)
        )
        self._columns = (
            list(dict.fromkeys([*workflow.columns, "fold"]))
            if workflow.columns
            else ["*"]
        )

    def _fit(self, dataset: DataFrame) -> CrossValidatorModel:
        with cached(dataset.select(self._columns)) as cached_df:
            return super()._fit(cached_df)


def build_example_workflows() -> dict[str, Workflow]:
    """Build one workflow per library estimator, using Spark preprocessing and the library's F2 or a Spark metric."""
    cube_root_sql = ", ".join(
        f"cbrt({name}) AS root_{name}" for name in SCREENINGS.features
    )

    def build_assembler(
        input_cols: Sequence[str], output_col: str = "features"
    ) -> VectorAssembler:
        return VectorAssembler(
            inputCols=list(input_cols), outputCol=output_col, handleInvalid="keep"
        )

    cube_root_stage = SQLTransformer(
        statement=f"SELECT *, {cube_root_sql} FROM __THIS__"
    )
    required_cols = ("row_id", "features", "label")
    return {
        "screening_network": Workflow(
            SCREENINGS,
            [
                cube_root_stage,
                build_assembler([f"root_{name}" for name in SCREENINGS.features]),
            ],
            NetworkClassifier(idCol="row_id", stepSize=0.005, maxIter=40),
            {"hiddenLayers": [[20], [50]], "regParam": [0.001, 1.0]},
            AggregateEvaluator(metric="f2"),
            required_cols,
        ),
        "progression_network": Workflow(
            PROGRESSIONS,
            [build_assembler(PROGRESSIONS.features)],
            NetworkRegressor(
                idCol="row_id", hiddenLayers=[50], stepSize=0.005, maxIter=40
            ),
            {"activation": ["relu", "tanh"], "regParam": [0.001, 1.0]},
            RegressionEvaluator(metricName="r2"),
            required_cols,
        ),
        "glyph_kernel": Workflow(
            GLYPHS,
            [
                build_assembler(GLYPHS.features, "scan"),
                PCA(k=32, inputCol="scan", outputCol="features"),
            ],
            KernelClassifier(idCol="row_id"),
            {"kernel": ["linear", "radial"], "cost": [1.0, 10.0]},
            MulticlassClassificationEvaluator(metricName="accuracy"),
            required_cols,
        ),
    }


def learners_in_caller_workflow(
    spark: SparkSession,
    data_dir: str,
    *,
    n_folds: int = 3,
    seed: int = 42,
    out_dir: str | None = None,
) -> DataFrame:
    """Tune and save each example workflow as an MLlib pipeline, then score its table with the reloaded model.

    Pipelines are saved under ``pipelines/<workflow>``, which must not exist yet. Writes the ``predictions`` table.
    """
    store = Outputs(spark, out_dir)
    workflows = build_example_workflows()

    def fit_and_score(name: str) -> DataFrame:
        df = workflows[name].table.read(spark, data_dir)
        predictions_df = run_workflow(
            workflows[name], df, f"{store.folder}/pipelines/{name}", n_folds, seed
        )
        return predictions_df.select(F.lit(name).alias("workflow"), "*")

    return store.write(
        "predictions",
        reduce(DataFrame.union, run_concurrently(spark, fit_and_score, workflows)),
    )


def run_workflow(
    workflow: Workflow, df: DataFrame, model_path: str, n_folds: int = 3, seed: int = 42
) -> DataFrame:
    """Fit preprocessing and cross-validation as one pipeline, save it, and score with the reloaded model.

    ``df`` is the output of ``workflow.table.read``. All rows with usable features are scored: 20% of the labelled
    rows as 'test', the rest as 'train', and unlabelled rows as 'new'. Each row includes ``best_params``,
    ``cv_score`` and ``test_score``. With fewer training rows than folds, these columns and the predictions are null.
    """
    table = workflow.table
    estimator = workflow.learner
    evaluator = workflow.evaluator
    split_spec = SplitSpec(0.2, n_folds, seed, fold_by_class=table.has_classes)
    labelled_df, train_counts = split_spec.apply(df.where(F.col("reason").isNull()))
    unlabelled_df = df.where(
        (F.col("reason") == "no_label") & table.is_whole()
    ).withColumn("split", F.lit("new"))
    df = labelled_df.unionByName(unlabelled_df, allowMissingColumns=True).withColumn(
        "label", finite_or_null(F.col("label") * 1.0)
    )
    df = materialize_step(expand_features(df, table.features))
    if sum(train_counts.values()) < n_folds:
        null_tuning_cols = (
            "string(null) best_params",
            "double(null) cv_score",
            "double(null) test_score",
        )
        return df.selectExpr(
            "row_id", "label", "split", "double(null) prediction", *null_tuning_cols
        )

    candidates = expand_grid(workflow.grid)
    param_maps = [
        {estimator.getParam(name): value for name, value in candidate.items()}
        for candidate in candidates
    ]
    pipeline = Pipeline(
        stages=[
            *workflow.preparation,
            _CachedCrossValidator(workflow, param_maps, n_folds),
        ]
    )
    pipeline.fit(df.where(F.col("split") == "train")).save(model_path)

    loaded_model = PipelineModel.load(model_path)
    predictions_df = loaded_model.transform(df)
    avg_metrics = loaded_model.stages[-1].avgMetrics
    best_index = find_best_index(
        [metric if evaluator.isLargerBetter() else -metric for metric in avg_metrics]
    )
    return predictions_df.select(
        "row_id",
        "label",
        "split",
        "prediction",
        F.lit(json.dumps(candidates[best_index])).alias("best_params"),
        score_literal(avg_metrics[best_index]).alias("cv_score"),
        score_literal(
            evaluator.evaluate(predictions_df.where(F.col("split") == "test"))
        ).alias("test_score"),
    )
