"""A workflow's cross-validation folds share one cached DataFrame with only the columns needed for tuning."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.tuning import CrossValidator

from tickfold.models.estimators import AggregateEvaluator, NetworkRegressor
from tickfold.plans.workflows import Workflow, run_workflow
from tickfold.sources.labelled import LabelledTable


def test_folds_share_one_cached_projection_that_is_unpersisted(
    spark, tmp_path, monkeypatch
):
    calls = []
    original_fit = CrossValidator._fit
    tuning_cols = ["row_id", "features", "label"]

    def spy_fit(validator, df):
        calls.append((df, df.storageLevel.useDisk))
        return original_fit(validator, df)

    monkeypatch.setattr(CrossValidator, "_fit", spy_fit)
    table = LabelledTable("waves", ("a", "b"), has_classes=False)
    estimator = NetworkRegressor(idCol="row_id")
    stages = [VectorAssembler(inputCols=["a", "b"], outputCol="features")]
    workflow = Workflow(
        table,
        stages,
        estimator,
        {"maxIter": [1]},
        AggregateEvaluator(metric="r2"),
        tuning_cols,
    )
    exprs = (
        "id row_id",
        "array(sin(id), cos(id)) features",
        "sin(id) label",
        "string(null) reason",
    )
    predictions_df = run_workflow(
        workflow, spark.range(60).selectExpr(*exprs), f"{tmp_path}/pipeline", n_folds=2
    )
    assert predictions_df.dropna().count() == 60
    ((prepared_df, was_cached),) = calls
    assert (
        prepared_df.columns == [*tuning_cols, "fold"]
        and was_cached
        and not prepared_df.storageLevel.useDisk
    )
