"""Linear interpolation for a table that holds one long series with no partition key.

The table is range-partitioned by its order column, and each partition interpolates between its own
non-null values. The remaining nulls lie at partition boundaries. To fill them, each partition's first and
last non-null value per column is propagated to the others, across any number of all-null partitions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickfold.operators.skew import broadcast_if_small
from tickfold.runtime import materialize_step, task_count

# Estimated broadcast size of the four boundary points for one range and column.
_BYTES_PER_EDGES = 256


def interpolate_along(df: DataFrame, order: str, columns: Sequence[str]) -> DataFrame:
    """Fill nulls in the double ``columns`` by linear interpolation between the nearest non-null values.

    Rows are sorted by the unique numeric column ``order``, and distance is measured in rows. Leading nulls
    are preserved and trailing nulls are forward-filled. The table is shuffled once.
    """
    n_ranges = task_count(df.sparkSession)
    quoted_names = [f"`{name}`" for name in columns]
    asc_window, desc_window = (
        f"PARTITION BY _range ORDER BY `{order}` {direction}"
        for direction in ("ASC", "DESC")
    )
    points = [
        f"if({name} IS NULL, NULL, struct(_place AS place, {name} AS value))"
        for name in quoted_names
    ]
    indexed_df = _with_range_id(df, order, n_ranges).selectExpr(
        "*", f"bigint(row_number() OVER ({asc_window})) AS _place"
    )
    neighbours_df = indexed_df.selectExpr(
        "*",
        *(
            f"{_last_non_null_sql(point, asc_window)} AS _before{i}"
            for i, point in enumerate(points)
        ),
        *(
            f"{_last_non_null_sql(point, desc_window)} AS _after{i}"
            for i, point in enumerate(points)
        ),
    )
    interior_fills = (
        F.expr(f"coalesce({name}, {_interpolation_sql(f'_before{i}', f'_after{i}')})")
        for i, name in enumerate(quoted_names)
    )
    filled_df = materialize_step(
        neighbours_df.withColumns(dict(zip(columns, interior_fills))).select(
            indexed_df.columns
        )
    )

    def build_edge_fill_sql(column_index: int, name: str) -> str:
        edges = f"_edges[{column_index}]"
        prev_point = f"if(_place > {edges}.last.place, {edges}.last, {edges}.before)"
        next_point = f"if(_place < {edges}.first.place, {edges}.first, {edges}.after)"
        return f"coalesce({name}, {_interpolation_sql(prev_point, next_point)}, {prev_point}.value)"

    edges_df = broadcast_if_small(
        _edges(filled_df, points), n_ranges * len(columns) * _BYTES_PER_EDGES
    )
    edge_fills = {
        column: F.expr(build_edge_fill_sql(i, name))
        for i, (column, name) in enumerate(zip(columns, quoted_names))
    }
    joined_df = filled_df.join(edges_df, "_range").withColumn(
        "_place", F.expr("_place + _edges[0].offset")
    )
    return joined_df.withColumns(edge_fills).select(df.columns)


def _with_range_id(df: DataFrame, order: str, n_ranges: int) -> DataFrame:
    """Bucket ``order`` into about ``n_ranges`` similarly sized ranges and repartition by the new ``_range`` column."""
    quantiles = df.approxQuantile(
        order, [i / n_ranges for i in range(n_ranges)], 0.25 / n_ranges
    )
    bucketizer = Bucketizer(
        splits=[-math.inf, *sorted({0.0, *quantiles}), math.inf],
        inputCol=order,
        outputCol="_range",
    )
    bucketed_df = bucketizer.transform(df).withColumn(
        "_range", F.col("_range").cast("int")
    )
    return bucketed_df.repartitionById(n_ranges, "_range")


def _edges(filled_df: DataFrame, points: Sequence[str]) -> DataFrame:
    """Find each range's ``first`` and ``last`` non-null point per column, and the nearest ``before`` and ``after`` it.

    Row positions are global, and ``offset`` is the number of rows preceding the range.
    """
    points_df = filled_df.selectExpr(
        "_range", f"posexplode(array({', '.join(points)})) AS (number, point)"
    )
    endpoints_df = points_df.groupBy("_range", "number").agg(
        F.count("*").alias("n"),
        *(F.expr(f"{agg}(point.place) AS {agg}_place") for agg in ("min", "max")),
        *(
            F.expr(f"{agg}_by(point.value, point.place) AS {agg}_value")
            for agg in ("min", "max")
        ),
    )
    asc_window, desc_window = (
        f"PARTITION BY number ORDER BY _range {direction}"
        for direction in ("ASC", "DESC")
    )
    global_endpoints_df = endpoints_df.selectExpr(
        "*", f"sum(n) OVER ({asc_window}) - n AS offset"
    ).selectExpr(
        "_range",
        "number",
        "offset",
        "if(min_place IS NULL, NULL, struct(offset + min_place AS place, min_value AS value)) AS first",
        "if(max_place IS NULL, NULL, struct(offset + max_place AS place, max_value AS value)) AS last",
    )
    edges_df = global_endpoints_df.selectExpr(
        "*",
        f"{_last_non_null_sql('last', asc_window)} before",
        f"{_last_non_null_sql('first', desc_window)} after",
    )
    sorted_edges = F.sort_array(
        F.collect_list(F.struct(*edges_df.drop("_range").columns))
    )
    return edges_df.groupBy("_range").agg(sorted_edges.alias("_edges"))


def _last_non_null_sql(point: str, window: str) -> str:
    return f"last({point}, true) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


def _interpolation_sql(prev_point: str, next_point: str) -> str:
    """Build SQL that interpolates between two points at ``_place``. Values are halved first to avoid overflow."""
    fraction = (
        f"(_place - {prev_point}.place) / ({next_point}.place - {prev_point}.place)"
    )
    return f"2 * ({prev_point}.value / 2 + ({next_point}.value / 2 - {prev_point}.value / 2) * ({fraction}))"
