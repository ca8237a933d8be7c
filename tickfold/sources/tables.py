"""Input table schemas, and the batch and streaming readers that enforce them."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCREENING_FEATURES = tuple(f"x{number:02d}" for number in range(1, 31))
PROGRESSION_FEATURES = (
    "age_years",
    "cohort",
    "body_mass",
    "pressure",
    *(f"serum{n}" for n in range(1, 7)),
)
SPECIMEN_FEATURES = ("leaf_length", "leaf_width", "pod_length", "pod_width")


def _labelled_schema_ddl(features: tuple[str, ...], label_type: str) -> str:
    return ", ".join(
        [
            "row_id bigint",
            *(f"{name} double" for name in features),
            f"label {label_type}",
        ]
    )


SCHEMAS = {
    "daily_bars": (
        "symbol string, ts date, open_price double, high_price double, low_price double, close_price double, "
        "volume bigint, dividends double, stock_splits double, fetched_at timestamp"
    ),
    "history_downloads": "download_id bigint, symbol string, fetched_at timestamp, body string",
    "instruments": "symbol string, exchange_code string, currency_code string, asset_kind string, long_name string",
    "portfolios": (
        "portfolio_id bigint, title string, benchmark_symbol string, "
        "risk_aversion double, min_weight double, max_weight double"
    ),
    "portfolio_members": "portfolio_id bigint, symbol string, list_place int",
    "target_weights": "portfolio_id bigint, rebalance_ts date, symbol string, weight double",
    "outside_forecasts": (
        "forecaster string, symbol string, ts date, prob_up double, price_call double, issued_at timestamp"
    ),
    "screenings": _labelled_schema_ddl(SCREENING_FEATURES, "int"),
    "progressions": _labelled_schema_ddl(PROGRESSION_FEATURES, "double"),
    "specimens": _labelled_schema_ddl(SPECIMEN_FEATURES, "int"),
    "glyphs": "row_id bigint, pixels array<int>, label int",
    "class_names": "dataset string, label int, class_name string",
}


def require_columns(actual: list[str], required: list[str], source_name: str) -> None:
    """Raise ``ValueError`` if any ``required`` column is missing from ``actual``."""
    missing = [name for name in required if name not in actual]
    if missing:
        raise ValueError(f"{source_name} lacks the columns {', '.join(missing)}")


def _get_validated_schema(spark: SparkSession, data_dir: str, name: str) -> StructType:
    """Return the declared schema after checking that the files contain its columns.

    Spark would otherwise read a missing column as nulls. Type mismatches fail at scan time.
    """
    schema = StructType.fromDDL(SCHEMAS[name])
    require_columns(
        spark.read.parquet(f"{data_dir}/{name}.parquet").columns,
        schema.names,
        f"table {name}",
    )
    return schema


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a directory, using its declared schema."""
    schema = _get_validated_schema(spark, data_dir, name)
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a streaming file source."""
    reader = spark.readStream.schema(_get_validated_schema(spark, data_dir, name))
    # By default the file source skips files more than a week older than the newest file.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source accepts a single file only through a glob pattern.
    escaped_dir = re.sub(r"([*?\[\]{}\\])", r"\\\1", str(data_dir))
    return reader.parquet(f"{escaped_dir}/{{{name}.parquet}}")
