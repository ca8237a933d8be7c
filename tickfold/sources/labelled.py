"""Labelled tables with a common schema: ``row_id``, ``features`` (an array of doubles) and ``label``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfold.functions.columns import finite_or_null
from tickfold.sources.tables import (
    PROGRESSION_FEATURES,
    SCREENING_FEATURES,
    SPECIMEN_FEATURES,
    read_table,
    require_columns,
)


@dataclass(frozen=True)
class LabelledTable:
    """A labelled table's feature columns and the validation rules for its training rows.

    ``packed_in`` names the array column if the table stores features in one array instead of separate columns.
    ``labels`` optionally restricts the allowed labels.
    """

    name: str
    features: tuple[str, ...]
    has_classes: bool = True
    packed_in: str | None = None
    labels: tuple[int, ...] | None = None

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read all rows, with non-finite features as null and a rejection ``reason`` on rows invalid for training."""
        df = self.with_features(read_table(spark, data_dir, self.name))
        return df.select(
            "row_id", "features", "label", self._rejection_reason().alias("reason")
        )

    def with_features(self, raw_df: DataFrame) -> DataFrame:
        """Replace the source feature columns, all of which are required, with a ``features`` array."""
        source_cols = [self.packed_in] if self.packed_in else list(self.features)
        require_columns(
            raw_df.columns, source_cols, f"input in the layout of {self.name}"
        )
        features = (
            F.col(self.packed_in).cast("array<double>")
            if self.packed_in
            else feature_array(source_cols)
        )
        return raw_df.select(
            *raw_df.drop(*source_cols).columns, features.alias("features")
        )

    def is_whole(self, features_col: str = "features") -> Column:
        """Check whether a row can be scored. Separate features can be imputed, but a packed array must be complete."""
        n_features = len(self.features)
        is_complete = (F.size(features_col) == n_features) & (
            F.size(F.array_compact(features_col)) == n_features
        )
        return is_complete.eqNullSafe(True) if self.packed_in else F.lit(True)

    def accepted(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read only the rows that are valid for training."""
        return self.read(spark, data_dir).where(F.col("reason").isNull()).drop("reason")

    def _rejection_reason(self) -> Column:
        reason = F.when(
            finite_or_null(F.col("label").cast("double")).isNull(), "no_label"
        )
        if self.labels:
            reason = reason.when(~F.col("label").isin(*self.labels), "unknown_label")
        return reason.when(~self.is_whole(), "incomplete_features")


SCREENINGS = LabelledTable("screenings", SCREENING_FEATURES, labels=(0, 1))
PROGRESSIONS = LabelledTable("progressions", PROGRESSION_FEATURES, has_classes=False)
SPECIMENS = LabelledTable("specimens", SPECIMEN_FEATURES)
GLYPHS = LabelledTable(
    "glyphs", tuple(f"p{index:02d}" for index in range(64)), packed_in="pixels"
)

LABELLED_TABLES = (SCREENINGS, PROGRESSIONS, SPECIMENS, GLYPHS)


def feature_array(columns: Sequence[str]) -> Column:
    """Combine the given columns into an array of doubles, replacing non-finite values with null."""
    element_exprs = (
        f"if(abs(double(`{name}`)) < double('inf'), double(`{name}`), null)"
        for name in columns
    )
    return F.expr(f"array({', '.join(element_exprs)})")


def expand_features(df: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Replace the ``features`` array with one double column per feature name."""
    select_exprs = []
    for column in df.columns:
        if column == "features":
            select_exprs += [
                f"get(features, {index}) AS `{name}`"
                for index, name in enumerate(feature_names)
            ]
        else:
            select_exprs.append(f"`{column}`")
    return df.selectExpr(*select_exprs)


def with_class_names(
    df: DataFrame,
    class_names: DataFrame,
    label_col: str = "label",
    output_col: str = "class_name",
) -> DataFrame:
    """Add each row's class name by joining on ``dataset`` and ``label_col``. Unmatched rows get null."""
    lookup_df = class_names.select(
        "dataset",
        F.col("label").alias(label_col),
        F.col("class_name").alias(output_col),
    )
    return df.join(lookup_df, ["dataset", label_col], "left").select(
        *df.columns, output_col
    )
