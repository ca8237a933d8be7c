"""Tests that the library's estimators and metrics work in MLlib pipelines and tuners."""

import math

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import functions as F

from tests import brute_force
from tests.running import JobResults
from tests.test_whole_table_models import (
    REGRESSION_TARGETS,
    dataset,
    collect_sorted_by_row_id,
)
from tickfold.functions.metrics import ConfusionMatrix
from tickfold.models.estimators import (
    AggregateEvaluator,
    KernelClassifier,
    NetworkClassifier,
    NetworkRegressor,
)
from tickfold.models.network import NetworkSearch
from tickfold.models.svm import SvmSearch
from tickfold.plans.workflows import learners_in_caller_workflow
from tickfold.runtime import create_local_df
from tickfold.sources.labelled import expand_features


def test_evaluator_accepts_metric_name_sql_or_column(spark, tmp_path):
    df = create_local_df(
        spark, [(1, 1), (1, 1), (1, 0), (0, 1), (0, 1), (0, 0)], "y int, call int"
    )
    evaluator = AggregateEvaluator(labelCol="y", predictionCol="call")
    cost = "sum(if(label > prediction, 5, prediction - label))"
    for metric, value in (
        ("f2", 10 / 16),
        ("mae", 0.5),
        (cost, 7),
        (ConfusionMatrix.tally().f_beta(0.5), 2.5 / 4.75),
    ):
        assert evaluator.evaluate(df, {evaluator.metric: metric}) == pytest.approx(
            value
        )
    assert evaluator.evaluate(df, {evaluator.positiveLabel: 0}) == pytest.approx(5 / 14)
    assert math.isnan(evaluator.evaluate(df.limit(0), {evaluator.metric: "r2"}))
    assert (
        evaluator.isLargerBetter()
        and not AggregateEvaluator(metric="rmse").isLargerBetter()
    )

    evaluator.copy({evaluator.metric: cost, evaluator.largerIsBetter: False}).save(
        f"{tmp_path}/cost"
    )
    loaded = AggregateEvaluator.load(f"{tmp_path}/cost")
    assert (loaded.evaluate(df), loaded.isLargerBetter()) == (7, False)
    with pytest.raises(ValueError, match="cannot be saved"):
        AggregateEvaluator(metric=F.count("*")).save(f"{tmp_path}/column")


def test_cross_validator_and_svm_search_select_same_params_by_f2(spark):
    data = dataset(spark, classifies=True)
    svm = KernelClassifier(idCol="row_id")
    kernels = ["linear", "radial"]
    search = SvmSearch(data, {"kernel": kernels, "C": [0.01, 3.0]}, fold_tolerance=5e-4)
    scores = search.mean_scores({"f2": ConfusionMatrix.tally().f2()})["f2"]
    grid = (
        ParamGridBuilder()
        .addGrid(svm.kernel, kernels)
        .addGrid(svm.cost, [0.01, 3.0])
        .build()
    )
    evaluator = AggregateEvaluator(metric=ConfusionMatrix.tally().f2())
    cv = CrossValidator(
        estimator=svm,
        estimatorParamMaps=grid,
        evaluator=evaluator,
        numFolds=2,
        foldCol="fold",
    )
    avg_metrics = cv.fit(data.rows).avgMetrics
    assert np.argmax(avg_metrics) == scores.argmax()
    np.testing.assert_allclose(avg_metrics, scores, atol=0.01)


def test_pipeline_save_and_load_preserves_predictions(spark, tmp_path):
    cols = ["a", "b", "c", "d"]
    df = expand_features(dataset(spark, classifies=False).rows, cols).withColumnRenamed(
        "label", "y"
    )
    estimator = NetworkRegressor(
        labelCol="y",
        predictionCol="estimate",
        hiddenLayers=[20],
        stepSize=0.01,
        maxIter=70,
    )
    preprocessing = Imputer(inputCols=cols, outputCols=cols), VectorAssembler(
        inputCols=cols, outputCol="features"
    )
    Pipeline(stages=[*preprocessing, estimator]).save(f"{tmp_path}/plan")
    model = Pipeline.load(f"{tmp_path}/plan").fit(df)
    model.save(f"{tmp_path}/model")
    expected = collect_sorted_by_row_id(
        model.transform(df).drop("features"), "estimate"
    )
    actual = collect_sorted_by_row_id(
        PipelineModel.load(f"{tmp_path}/model").transform(df).drop("features"),
        "estimate",
    )
    np.testing.assert_array_equal(actual, expected)
    assert brute_force.r2(REGRESSION_TARGETS, expected) > 0.55


def test_batched_param_map_fit_matches_individual_fit(spark, monkeypatch):
    df = dataset(spark, classifies=True).rows
    estimator = NetworkClassifier(idCol="row_id", maxIter=5)
    fit_counts = []
    df = df.withColumn("label", F.expr("if(row_id = 7, NULL, 10 * label)"))
    fit = NetworkSearch._fit
    monkeypatch.setattr(
        NetworkSearch,
        "_fit",
        lambda search, fits: fit_counts.append(len(fits)) or fit(search, fits),
    )
    param_maps = [
        {estimator.activation: "tanh"},
        {estimator.seed: 1},
        {estimator.hiddenLayers: [5, 5]},
    ]
    *_, batched_model = estimator.fit(df, param_maps)
    assert fit_counts == [2, 1] and batched_model.classes.tolist() == [0, 10, 20]
    scored = sorted(batched_model.transform(df).drop("features").collect())
    assert scored == sorted(
        estimator.fit(df.repartition(3), param_maps[2])
        .transform(df)
        .drop("features")
        .collect()
    )
    assert all(row.prediction == 10 * row.probability.argmax() for row in scored)
    with pytest.raises(Exception, match="features must have 4 values"):
        batched_model.transform(
            df.withColumn("features", F.slice("features", 1, 3))
        ).collect()


def test_example_workflows_train_and_score_unlabelled_rows(spark, learning_dir):
    result = JobResults(spark, learning_dir, [learners_in_caller_workflow])[
        learners_in_caller_workflow
    ]
    assert (
        result["prediction"].notna().all()
        and not result.duplicated(["workflow", "row_id"]).any()
    )
    assert (result["label"].isna() == (result["split"] == "new")).all()
    test_splits = dict(list(result.query("split == 'test'").groupby("workflow")))
    glyphs = test_splits["glyph_kernel"]
    progressions = test_splits["progression_network"]
    assert (
        0.82
        < (glyphs["label"] == glyphs["prediction"]).mean()
        == pytest.approx(glyphs["test_score"].iat[0])
    )
    r2 = brute_force.r2(progressions["label"], progressions["prediction"])
    assert 0.4 < r2 == pytest.approx(progressions["test_score"].iat[0])
    assert test_splits["screening_network"]["test_score"].iat[0] > 0.7
