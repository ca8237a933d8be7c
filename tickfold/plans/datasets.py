"""Jobs that validate labelled tables and prepare them for training."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfold.operators import prepare, sampling
from tickfold.operators.series import interpolate_along
from tickfold.runtime import run_concurrently
from tickfold.sources.labelled import (
    GLYPHS,
    LABELLED_TABLES,
    PROGRESSIONS,
    SCREENINGS,
    SPECIMENS,
    LabelledTable,
    expand_features,
    with_class_names,
)
from tickfold.sources.store import Outputs
from tickfold.sources.tables import read_table

__all__ = [
    "decode_class_names",
    "impute_training_means",
    "interpolate_feature_table",
    "load_labelled_tables",
    "mask_feature_cells",
    "stratified_folds",
    "stratified_split",
]


def load_labelled_tables(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Validate and write the labelled tables, and return a profile of every feature.

    Accepted rows are written under the table's name with one double column per feature.
    Rejected rows go to ``<name>_rejected`` with a reason.
    """
    outputs = Outputs(spark, out_dir)

    def load_and_profile(table: LabelledTable) -> DataFrame:
        df = table.read(spark, data_dir)
        accepted_df = df.where(F.col("reason").isNull()).drop("reason")
        n_rows = outputs.write(
            table.name, expand_features(accepted_df, table.features)
        ).count()
        n_rejected = outputs.write(
            f"{table.name}_rejected", df.where(F.col("reason").isNotNull())
        ).count()
        features = spark.range(1, numPartitions=1).select(
            F.posexplode(F.lit(list(table.features))).alias("place", "feature")
        )
        return features.join(
            prepare.profile_features(accepted_df), "place", "left"
        ).select(
            F.lit(table.name).alias("dataset"),
            "feature",
            F.lit(n_rows).cast("bigint").alias("n_rows"),
            F.lit(n_rejected).cast("bigint").alias("n_rejected"),
            (n_rows - F.coalesce("n_known", F.lit(0))).alias("n_missing"),
            "mean_value",
            "deviation",
            "min_value",
            "max_value",
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(spark, load_and_profile, LABELLED_TABLES),
    )


def decode_class_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the class name for every row of the classification tables."""
    label_dfs = [
        table.read(spark, data_dir).select(
            F.lit(table.name).alias("dataset"), "row_id", "label"
        )
        for table in (SCREENINGS, SPECIMENS, GLYPHS)
    ]
    return with_class_names(
        reduce(DataFrame.unionByName, label_dfs),
        read_table(spark, data_dir, "class_names"),
    )


def mask_feature_cells(
    spark: SparkSession, data_dir: str, *, rate: float = 0.05, seed: int = 42
) -> DataFrame:
    """Mask a reproducible random fraction of specimen feature values, to test models on missing data."""
    mask = prepare.cell_mask(rate, seed)
    cells = prepare.feature_cells(
        SPECIMENS.read(spark, data_dir),
        SPECIMENS.features,
        original_value="features",
        masked=mask,
        masked_value=prepare.masked(mask),
    )
    return cells.select(
        "row_id", "feature", "original_value", "label", "masked", "masked_value"
    )


def impute_training_means(
    spark: SparkSession, data_dir: str, *, test_share: float = 0.2, seed: int = 42
) -> DataFrame:
    """Randomly split the progressions and impute missing values two ways: with zero and with the training mean."""
    df = sampling.with_random_split(
        PROGRESSIONS.accepted(spark, data_dir), test_share, seed
    )
    n_test = df.where(F.col("split") == "test").count()
    cells = prepare.feature_cells(
        df.withColumn("n_test", F.lit(n_test).cast("bigint")),
        PROGRESSIONS.features,
        was_missing=F.transform("features", lambda value: value.isNull()),
        zero_filled=prepare.filled_with_constant(0),
        mean_filled=prepare.filled_with_means(
            df.where(F.col("split") == "train"), len(PROGRESSIONS.features)
        ),
    )
    return cells.select(
        "row_id",
        "feature",
        "n_test",
        "was_missing",
        "zero_filled",
        "split",
        "mean_filled",
    )


def interpolate_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolate missing screening features, treating the table as one series ordered by ``row_id``.

    Null and non-finite values count as missing, and distance is measured in rows. Leading nulls stay
    null, and trailing nulls are forward-filled. ``n_filled`` is the number of values filled in each row.
    """
    df = (
        SCREENINGS.read(spark, data_dir)
        .drop("reason")
        .withColumn("n_known", F.size(F.array_compact("features")))
    )
    interpolated_df = interpolate_along(
        expand_features(df, SCREENINGS.features), "row_id", SCREENINGS.features
    )
    n_filled = F.size(F.array_compact(F.array(*SCREENINGS.features))) - F.col("n_known")
    return interpolated_df.withColumn("n_filled", n_filled).drop("n_known")


def stratified_split(
    spark: SparkSession, data_dir: str, *, test_share: float = 0.2, seed: int = 42
) -> DataFrame:
    """Return a reproducible random train/test split of the labelled glyphs that preserves class proportions."""
    df = sampling.with_random_split(
        _read_known_labels(spark, data_dir, GLYPHS), test_share, seed, stratified=True
    )
    count_aggs = F.count("*").alias("class_rows"), F.count_if(
        F.col("split") == "test"
    ).alias("class_test_rows")
    with_counts_df = df.join(df.groupBy("label").agg(*count_aggs), "label")
    return with_counts_df.select(
        "row_id", "label", "class_rows", "class_test_rows", "split"
    )


def stratified_folds(
    spark: SparkSession, data_dir: str, *, n_folds: int = 5
) -> DataFrame:
    """Assign the labelled specimens to unshuffled cross-validation folds, both plain and stratified by class."""
    df = _read_known_labels(spark, data_dir, SPECIMENS)
    plain_folds_df = sampling.with_folds(df, n_folds, "plain_fold")
    return sampling.with_folds(
        plain_folds_df, n_folds, "stratified_fold", stratified=True
    )


def _read_known_labels(
    spark: SparkSession, data_dir: str, table: LabelledTable
) -> DataFrame:
    return (
        table.read(spark, data_dir)
        .where(F.col("label").isNotNull())
        .select("row_id", "label")
    )
