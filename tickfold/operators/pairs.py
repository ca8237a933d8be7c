"""Pairwise covariances and correlations between the members of a group.

Blocked matrix multiplication avoids joining pairs on date. A task multiplies two blocks of members
to compute one tile of the result and emits only the requested pairs. Large groups are split across
many tiles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickfold.kernels.covariance import (
    center_columns,
    find_candidate_pairs,
    pairwise_correlation,
)
from tickfold.operators.grouped import Columns, Group, apply_per_group
from tickfold.operators.panel import Panel, to_date_matrix
from tickfold.runtime import task_count

# Maps a left and a right block to named matrices. An optional "keep" mask selects the pairs to return.
PairMetric = Callable[[Group, Group], dict[str, np.ndarray]]

# Tiles are computed in chunks of this many left-side members to bound the matrix sizes.
_CHUNK_SIZE = 512
# Members per batch. Each batch is compared with the union of its members' candidates left after pruning.
_METRIC_BATCH_SIZE = 32


def compute_covariances(panel: Panel, carry: Sequence[str] = ()) -> DataFrame:
    """Compute the population ``covariance`` (divisor ``n_dates``), means and variances for every ordered pair.

    Self-pairs are included. Member columns in ``carry`` are passed through with the suffixes ``_a`` and ``_b``.
    """

    def compute_metrics(left: Group, right: Group) -> dict[str, np.ndarray]:
        raw_a = to_date_matrix(left)
        raw_b = to_date_matrix(right)
        a = center_columns(raw_a)
        b = center_columns(raw_b)
        return {
            "n_dates": len(a),
            "covariance": a.T @ b / len(a),
            "mean_a": raw_a.mean(axis=0)[:, None],
            "mean_b": raw_b.mean(axis=0),
            "variance_a": (a * a).mean(axis=0)[:, None],
            "variance_b": (b * b).mean(axis=0),
        }

    schema = "n_dates bigint, covariance double, mean_a double, mean_b double, variance_a double, variance_b double"
    return symmetrise_pairs(
        _compute_pair_metrics(
            panel.with_min_dates(2),
            ["ret"],
            compute_metrics,
            schema,
            with_itself=True,
            carry=carry,
        )
    )


def compute_correlations(panel: Panel, values: Sequence[str] = ("ret",)) -> DataFrame:
    """Compute ``<value>_correlation`` over ``n_<value>`` common dates for every ordered pair, including self-pairs."""

    def compute_metrics(left: Group, right: Group) -> dict[str, np.ndarray]:
        metrics = {}
        for value in values:
            count, correlation = pairwise_correlation(
                to_date_matrix(left, value), to_date_matrix(right, value)
            )
            metrics |= {f"n_{value}": count, f"{value}_correlation": correlation}
        return metrics

    schema = ", ".join(
        f"n_{value} bigint, {value}_correlation double" for value in values
    )
    return symmetrise_pairs(
        _compute_pair_metrics(panel, values, compute_metrics, schema, with_itself=True)
    )


def find_correlated_pairs(
    panel: Panel, threshold: float, min_dates: int = 2, carry: Sequence[str] = ()
) -> DataFrame:
    """Find the unordered pairs of distinct members whose return correlation is at least ``threshold``.

    Member columns in ``carry`` are passed through with the suffixes ``_a`` and ``_b``.
    """

    def compute_metrics(left: Group, right: Group) -> dict[str, np.ndarray]:
        count, correlation = compute_strong_correlations(
            to_date_matrix(left), to_date_matrix(right), threshold
        )
        return {
            "n_dates": count,
            "correlation": correlation,
            "keep": (count >= min_dates) & (correlation >= threshold),
        }

    if panel.max_blocks > 1:
        panel = panel.with_members(
            panel.members.join(panel.histories.select("symbol"), "symbol", "left_semi")
        )
    schema = "n_dates bigint, correlation double"
    return _compute_pair_metrics(
        panel.with_min_dates(min_dates),
        ["ret"],
        compute_metrics,
        schema,
        with_itself=False,
        carry=carry,
    )


def compute_strong_correlations(
    a: np.ndarray, b: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compute common date counts and correlations between the columns of ``a`` and ``b``.

    Runs inside a task. Pairs pruned as provably below ``threshold`` get a count of 0 and a NaN correlation.
    """
    shape = a.shape[1], b.shape[1]
    count = np.zeros(shape, np.int64)
    correlation = np.full(shape, np.nan)
    candidate_mask = (
        find_candidate_pairs(a, b, threshold)
        if count.size > _METRIC_BATCH_SIZE**2
        else count == 0
    )
    for start in range(0, len(count), _METRIC_BATCH_SIZE):
        rows = slice(start, start + _METRIC_BATCH_SIZE)
        col_mask = candidate_mask[rows].any(axis=0)
        count[rows, col_mask], correlation[rows, col_mask] = pairwise_correlation(
            a[:, rows], b[:, col_mask]
        )
    return count, correlation


def symmetrise_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each pair as both (a, b) and (b, a). Self-pairs are emitted once."""
    original = F.struct(*pairs.columns)
    swapped = F.struct(
        *(F.col(_swap_side_suffix(name)).alias(name) for name in pairs.columns)
    )
    is_self_pair = F.col("symbol_a") == F.col("symbol_b")
    return pairs.select(
        F.inline(
            F.when(is_self_pair, F.array(original)).otherwise(
                F.array(original, swapped)
            )
        )
    )


def orient_pairs(pairs: DataFrame, *columns: str) -> DataFrame:
    """Swap sides where needed so that side a sorts first by the given pass-through ``columns``."""

    def sort_key(side: str) -> Column:
        return F.struct(*(F.col(f"{name}_{side}").alias(name) for name in columns))

    suffixed_cols = [name for name in pairs.columns if _swap_side_suffix(name) != name]
    oriented_cols = {
        name: F.when(
            sort_key("a") > sort_key("b"), F.col(_swap_side_suffix(name))
        ).otherwise(F.col(name))
        for name in suffixed_cols
    }
    return pairs.withColumns(oriented_cols)


def _swap_side_suffix(name: str) -> str:
    return name[:-2] + {"_a": "_b", "_b": "_a"}.get(name[-2:], name[-2:])


def _compute_pair_metrics(
    panel: Panel,
    values: Sequence[str],
    metric_fn: PairMetric,
    schema: str,
    with_itself: bool,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Apply ``metric_fn`` within and across each group's blocks, returning each unordered pair once."""
    member_cols = ["symbol", *carry]
    member_fields = [
        f"{name}_{side} {panel.members.schema[name].dataType.simpleString()}"
        for name in member_cols
        for side in "ab"
    ]
    schema = ", ".join([*member_fields, schema])

    def build_pairs(left: Group, right: Group, mask: np.ndarray) -> Columns:
        metrics = metric_fn(left, right)
        i, j = np.nonzero(mask & metrics.pop("keep", True))
        pairs = {
            name: np.broadcast_to(matrix, mask.shape)[i, j]
            for name, matrix in metrics.items()
        }
        for name in member_cols:
            pairs |= {f"{name}_a": left[name][i], f"{name}_b": right[name][j]}
        return pairs

    def compare_within_block(members: Group) -> Iterator[Columns]:
        for chunk_index, chunk in enumerate(members.slices(_CHUNK_SIZE)):
            remaining = Group(members.table.slice(chunk_index * _CHUNK_SIZE))
            yield build_pairs(
                chunk,
                remaining,
                np.triu(
                    np.ones((len(chunk), len(remaining)), bool), 0 if with_itself else 1
                ),
            )

    def compare_across_blocks(members: Group) -> Iterator[Columns]:
        is_left = members["block"] == members["first_block"]
        left = members.where(is_left)
        right = members.where(~is_left)
        if len(right):
            for chunk in left.slices(_CHUNK_SIZE):
                yield build_pairs(chunk, right, np.ones((len(chunk), len(right)), bool))

    def compute_diagonal_tiles(subpanel: Panel) -> DataFrame:
        series = subpanel.series.select(*subpanel.blocks, *member_cols, *values)
        return apply_per_group(
            series, subpanel.blocks, "symbol", compare_within_block, schema
        ).drop("block")

    within_block_pairs = reduce(
        DataFrame.union, map(compute_diagonal_tiles, panel.parts())
    )
    if not panel.count_wide_blocks():
        return within_block_pairs
    tile_coords = {
        "first_block": F.least("block", "partner"),
        "second_block": F.greatest("block", "partner"),
    }
    tile_keys = [*panel.keys, *tile_coords]
    tiles = (
        panel.wide()
        .series.withColumn(
            "partner", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
        )
        .where(F.col("partner") != F.col("block"))
        .withColumns(tile_coords)
        .select(*panel.blocks, *member_cols, *values, *tile_coords)
        .repartition(task_count(within_block_pairs.sparkSession, waves=3), *tile_keys)
    )
    return within_block_pairs.unionByName(
        apply_per_group(tiles, tile_keys, "symbol", compare_across_blocks, schema).drop(
            *tile_coords
        )
    )
